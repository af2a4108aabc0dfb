-- Distinct rejected rows with reason and whether a later accepted row of the key exists.
WITH env AS (
    SELECT 'raw_owned' AS source, CAST(account_id AS VARCHAR) AS key, status, fetched_at, body AS text, FALSE AS is_html, FALSE AS no_data FROM raw_owned
    UNION ALL SELECT 'raw_wishlist', account_id || '/' || page, status, fetched_at, body, FALSE, FALSE FROM raw_wishlist
    UNION ALL SELECT 'raw_achievements', account_id || '/' || steam_appid, status, fetched_at, body, FALSE, status = 400 FROM raw_achievements
    UNION ALL SELECT 'raw_store_pages', CAST(steam_appid AS VARCHAR), status, fetched_at, html, TRUE, FALSE FROM raw_store_pages
    UNION ALL SELECT 'raw_played', account_id || '/' || page, status, fetched_at, body, FALSE, FALSE FROM raw_played
    UNION ALL SELECT 'raw_trophies', account_id || '/' || ps_np_title_id, status, fetched_at, body, FALSE, FALSE FROM raw_trophies
    UNION ALL SELECT 'raw_catalog', CAST(igdb_id AS VARCHAR), status, fetched_at, body, FALSE, FALSE FROM raw_catalog
), judged AS (
    SELECT source, key, status, fetched_at,
           CASE WHEN NOT (status BETWEEN 200 AND 299) AND NOT no_data THEN 'status'
                WHEN status BETWEEN 200 AND 299 AND (text IS NULL OR text = '' OR (NOT is_html AND NOT json_valid(text))) THEN 'body'
           END AS reason
    FROM env
), accepted AS (
    SELECT source, key, max(fetched_at) AS latest_ok FROM judged WHERE reason IS NULL GROUP BY source, key
)
SELECT DISTINCT j.source, j.key, j.status, j.fetched_at, j.reason,
       coalesce(a.latest_ok > j.fetched_at, FALSE) AS superseded
FROM judged j LEFT JOIN accepted a USING (source, key)
WHERE j.reason IS NOT NULL
