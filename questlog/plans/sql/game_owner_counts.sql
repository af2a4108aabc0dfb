-- Owners, players, play hours and wishers per store game.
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
), apps AS (SELECT steam_appid FROM owned UNION SELECT steam_appid FROM wished)
SELECT a.steam_appid,
       (SELECT count(DISTINCT account_id) FROM owned o WHERE o.steam_appid = a.steam_appid) AS n_owners,
       (SELECT count(DISTINCT account_id) FROM owned o WHERE o.steam_appid = a.steam_appid AND o.playtime > 0) AS n_players,
       coalesce((SELECT sum(playtime) FROM owned o WHERE o.steam_appid = a.steam_appid) / 60, 0) AS playtime_hours,
       (SELECT count(DISTINCT account_id) FROM wished w WHERE w.steam_appid = a.steam_appid) AS n_wishers
FROM apps a
