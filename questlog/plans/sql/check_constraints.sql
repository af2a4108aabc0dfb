-- NOT NULL and UNIQUE violations in the candidate rows of the four tables.
WITH owned AS (
WITH counted AS (
    SELECT account_id, body
    FROM raw_owned
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) = 1
), games AS (
    SELECT account_id,
           unnest(from_json(body, '{"response":{"games":[{"appid":"BIGINT","name":"VARCHAR","playtime_forever":"BIGINT","rtime_last_played":"BIGINT"}]}}').response.games) AS g
    FROM counted
)
SELECT account_id,
       g.appid AS steam_appid,
       g.name AS title,
       TRUE AS owned,
       CAST(g.playtime_forever AS DOUBLE) AS playtime,
       to_timestamp(g.rtime_last_played) AS last_played
FROM games
), wished AS (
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
), played AS (
WITH counted AS (
    SELECT account_id, page,
           from_json(body, '{"titles":[{"titleId":"VARCHAR","name":"VARCHAR","category":"VARCHAR","playDuration":"VARCHAR","firstPlayedDateTime":"VARCHAR","lastPlayedDateTime":"VARCHAR","concept":{"genres":["VARCHAR"]}}]}').titles AS titles
    FROM raw_played
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY account_id, page ORDER BY fetched_at DESC) = 1
), elements AS (
    SELECT account_id, page, unnest(titles) AS t, generate_subscripts(titles, 1) AS pos FROM counted
), parsed AS (
    SELECT account_id, page, pos,
           t.titleId AS ps_np_title_id, t.name AS title, t.category AS console,
           t.playDuration AS d, t.firstPlayedDateTime AS f, t.lastPlayedDateTime AS l, t.concept.genres AS genres
    FROM elements
)
SELECT account_id, ps_np_title_id, title, console,
       CASE WHEN regexp_full_match(d, 'PT(?:[0-9]+H)?(?:[0-9]+M)?(?:[0-9]+S)?') THEN
           round_even((coalesce(TRY_CAST(nullif(regexp_extract(d, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$', 1), '') AS BIGINT), 0) * 3600
                     + coalesce(TRY_CAST(nullif(regexp_extract(d, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$', 2), '') AS BIGINT), 0) * 60
                     + coalesce(TRY_CAST(nullif(regexp_extract(d, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$', 3), '') AS BIGINT), 0)) / 6.0, 0) / 10
       END AS playtime,
       CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
            THEN timezone('UTC', TRY_CAST(replace(replace(f, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS first_played,
       CASE WHEN regexp_full_match(l, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
            THEN timezone('UTC', TRY_CAST(replace(replace(l, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS last_played,
       genres
FROM parsed
QUALIFY ps_np_title_id IS NULL OR row_number() OVER (PARTITION BY account_id, ps_np_title_id ORDER BY page, pos) = 1
), catalog AS (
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
), steam AS (
    SELECT 'steam_library' AS table_name, * FROM owned UNION ALL SELECT 'steam_wishlist', account_id, steam_appid, title, NULL, NULL, NULL FROM wished
)
SELECT table_name, 'not_null:steam_appid' AS rule, coalesce(CAST(account_id AS VARCHAR), 'NULL') AS key, count(*) AS n_rows
FROM steam WHERE steam_appid IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'not_null:title', coalesce(CAST(account_id AS VARCHAR), 'NULL') || '/' || coalesce(CAST(steam_appid AS VARCHAR), 'NULL'), count(*)
FROM steam WHERE title IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'unique:account_id,steam_appid', account_id || '/' || steam_appid, count(*)
FROM steam WHERE account_id IS NOT NULL AND steam_appid IS NOT NULL GROUP BY table_name, account_id, steam_appid HAVING count(*) > 1
UNION ALL
SELECT 'ps_played_titles', 'not_null:ps_np_title_id', coalesce(CAST(account_id AS VARCHAR), 'NULL'), count(*)
FROM played WHERE ps_np_title_id IS NULL GROUP BY account_id
UNION ALL
SELECT 'igdb_data', 'unique:igdb_id', CAST(igdb_id AS VARCHAR), count(*)
FROM catalog WHERE igdb_id IS NOT NULL GROUP BY igdb_id HAVING count(*) > 1
