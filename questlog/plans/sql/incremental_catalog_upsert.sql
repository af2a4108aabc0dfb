-- Stored catalog after upserting every landed record: latest usable per game.
WITH counted AS (
    SELECT igdb_id,
           from_json(body, '{"id":"BIGINT","name":"VARCHAR","first_release_date":"BIGINT","rating":"DOUBLE","rating_count":"INTEGER","aggregated_rating":"DOUBLE","aggregated_rating_count":"INTEGER","summary":"VARCHAR","storyline":"VARCHAR","genres":[{"name":"VARCHAR"}],"keywords":[{"name":"VARCHAR"}],"platforms":[{"name":"VARCHAR"}],"themes":[{"name":"VARCHAR"}]}') AS b
    FROM raw_catalog
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY igdb_id ORDER BY fetched_at DESC) = 1
)
SELECT b.id AS igdb_id, b.name AS name, to_timestamp(b.first_release_date) AS first_release_date,
       CASE WHEN len(b.platforms) > 0 THEN list_transform(b.platforms, lambda x: x.name) END AS platforms,
       b.rating AS rating, b.rating_count AS rating_count,
       b.aggregated_rating AS critics_rating, b.aggregated_rating_count AS critics_rating_count,
       b.summary AS summary, b.storyline AS storyline,
       CASE WHEN len(b.genres) > 0 THEN list_transform(b.genres, lambda x: x.name) END AS genres,
       CASE WHEN len(b.themes) > 0 THEN list_transform(b.themes, lambda x: x.name) END AS themes,
       CASE WHEN len(b.keywords) > 0 THEN list_transform(b.keywords, lambda x: x.name) END AS keywords
FROM counted
