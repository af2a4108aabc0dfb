-- Latest usable catalog records whose category is not a mod, episode or season.
WITH counted AS (
    SELECT from_json(body, '{"id":"BIGINT","name":"VARCHAR","category":"INTEGER"}') AS b
    FROM raw_catalog
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY igdb_id ORDER BY fetched_at DESC) = 1
)
SELECT b.id AS igdb_id, b.name AS name, b.category AS category
FROM counted
WHERE b.category IS NULL OR b.category NOT IN (5, 6, 7)
