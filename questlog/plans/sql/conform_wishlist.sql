-- Wished games in the library's shape.
WITH wished AS (
WITH counted AS (
    SELECT account_id, page, body
    FROM raw_wishlist
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY account_id, page ORDER BY fetched_at DESC) = 1
), flagged AS (
    SELECT *,
           (json_type(body) = 'ARRAY' AND json_array_length(body) = 0)
           OR (json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0) AS is_empty
    FROM counted
), limits AS (
    SELECT account_id, min(page) FILTER (WHERE is_empty) AS first_empty FROM flagged GROUP BY account_id
), kept AS (
    SELECT f.account_id, f.page, f.body
    FROM flagged f JOIN limits l USING (account_id)
    WHERE (l.first_empty IS NULL OR f.page < l.first_empty) AND json_type(f.body) = 'OBJECT'
), entries AS (
    SELECT account_id, page, unnest(map_entries(json_transform(body, '"MAP(VARCHAR, JSON)"'))) AS e FROM kept
), rows AS (
    SELECT account_id, page, TRY_CAST(e.key AS BIGINT) AS steam_appid,
           json_extract_string(e.value, '$.name') AS title
    FROM entries
)
SELECT account_id, steam_appid, title
FROM rows
QUALIFY steam_appid IS NULL OR row_number() OVER (PARTITION BY account_id, steam_appid ORDER BY page) = 1
)
SELECT account_id, steam_appid, title, FALSE AS owned, CAST(NULL AS DOUBLE) AS playtime, CAST(NULL AS TIMESTAMPTZ) AS last_played,
       CAST(NULL AS DOUBLE) AS achievement_progress, CAST(NULL AS INTEGER) AS completed_achievements, CAST(NULL AS INTEGER) AS total_achievements
FROM wished
