-- Landed rows per source, UTC landing hour and outcome.
WITH env AS (
    SELECT 'raw_owned' AS source, CAST(account_id AS VARCHAR) AS key, status, fetched_at, body AS text, FALSE AS is_html, FALSE AS no_data FROM raw_owned
    UNION ALL SELECT 'raw_wishlist', account_id || '/' || page, status, fetched_at, body, FALSE, FALSE FROM raw_wishlist
    UNION ALL SELECT 'raw_achievements', account_id || '/' || steam_appid, status, fetched_at, body, FALSE, status = 400 FROM raw_achievements
    UNION ALL SELECT 'raw_store_pages', CAST(steam_appid AS VARCHAR), status, fetched_at, html, TRUE, FALSE FROM raw_store_pages
    UNION ALL SELECT 'raw_played', account_id || '/' || page, status, fetched_at, body, FALSE, FALSE FROM raw_played
    UNION ALL SELECT 'raw_trophies', account_id || '/' || ps_np_title_id, status, fetched_at, body, FALSE, FALSE FROM raw_trophies
    UNION ALL SELECT 'raw_catalog', CAST(igdb_id AS VARCHAR), status, fetched_at, body, FALSE, FALSE FROM raw_catalog
)
SELECT source, date_trunc('hour', fetched_at) AS window_start,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'usable' WHEN no_data THEN 'no_data' ELSE 'error' END AS outcome,
       count(*) AS n_rows
FROM env
GROUP BY ALL
