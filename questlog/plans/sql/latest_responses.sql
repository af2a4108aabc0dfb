-- Per source and key: the latest 2xx response with a non-empty body, and the number of distinct fetches.
WITH env AS (
    SELECT 'raw_owned' AS source, CAST(account_id AS VARCHAR) AS key, status, fetched_at, body AS text, FALSE AS is_html, FALSE AS no_data FROM raw_owned
    UNION ALL SELECT 'raw_wishlist', account_id || '/' || page, status, fetched_at, body, FALSE, FALSE FROM raw_wishlist
    UNION ALL SELECT 'raw_achievements', account_id || '/' || steam_appid, status, fetched_at, body, FALSE, status = 400 FROM raw_achievements
    UNION ALL SELECT 'raw_store_pages', CAST(steam_appid AS VARCHAR), status, fetched_at, html, TRUE, FALSE FROM raw_store_pages
    UNION ALL SELECT 'raw_played', account_id || '/' || page, status, fetched_at, body, FALSE, FALSE FROM raw_played
    UNION ALL SELECT 'raw_trophies', account_id || '/' || ps_np_title_id, status, fetched_at, body, FALSE, FALSE FROM raw_trophies
    UNION ALL SELECT 'raw_catalog', CAST(igdb_id AS VARCHAR), status, fetched_at, body, FALSE, FALSE FROM raw_catalog
), good AS (
    SELECT source, key, fetched_at, status FROM env
    WHERE status BETWEEN 200 AND 299 AND text IS NOT NULL AND text <> ''
    QUALIFY row_number() OVER (PARTITION BY source, key ORDER BY fetched_at DESC) = 1
), fetches AS (
    SELECT source, key, count(DISTINCT fetched_at) AS n_fetches FROM env GROUP BY source, key
)
SELECT g.source, g.key, g.fetched_at, g.status, f.n_fetches
FROM good g JOIN fetches f USING (source, key)
