-- One catalog game per app: a lone link as is; else the most rated allowed game, then earliest, then lowest id.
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
), apps AS (SELECT steam_appid FROM owned UNION SELECT steam_appid FROM wished), links AS (
    SELECT website_id, game, unnest(list_distinct(regexp_extract_all(url, '/app/([0-9]+)', 1))) AS digits
    FROM websites WHERE category = 13
), matches AS (
    SELECT a.steam_appid, l.website_id, l.game AS igdb_id, count(*) OVER (PARTITION BY a.steam_appid) AS n_links
    FROM apps a JOIN links l ON CAST(a.steam_appid AS VARCHAR) = l.digits
), facts AS (
    SELECT igdb_id, from_json(body, '{"category":"INTEGER","total_rating_count":"INTEGER","first_release_date":"BIGINT"}') AS f
    FROM raw_catalog
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY igdb_id ORDER BY fetched_at DESC) = 1
), ranked AS (
    SELECT m.steam_appid, m.igdb_id, m.n_links,
           m.n_links = 1 OR (fa.igdb_id IS NOT NULL AND coalesce(fa.f.category NOT IN (5, 6, 7), TRUE)) AS allowed,
           row_number() OVER (PARTITION BY m.steam_appid ORDER BY
               (m.n_links = 1 OR (fa.igdb_id IS NOT NULL AND coalesce(fa.f.category NOT IN (5, 6, 7), TRUE))) DESC,
               coalesce(fa.f.total_rating_count, 0) DESC,
               coalesce(to_timestamp(fa.f.first_release_date), TIMESTAMPTZ '2027-01-01 00:00:00+00') ASC,
               m.igdb_id ASC) AS rn
    FROM matches m LEFT JOIN facts fa ON fa.igdb_id = m.igdb_id
)
SELECT a.steam_appid, CASE WHEN r.allowed THEN r.igdb_id END AS igdb_id, coalesce(r.n_links, 0) AS n_links
FROM apps a LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (steam_appid)
