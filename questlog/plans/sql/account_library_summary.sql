-- Per account: owned, played, play hours, achievement progress and wishlist size.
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
), ach AS (
WITH counted AS (
    SELECT account_id, steam_appid, status,
           CASE WHEN json_valid(body) THEN from_json(body, '{"playerstats":{"success":"BOOLEAN","achievements":[{"achieved":"INTEGER"}]}}') END AS p
    FROM raw_achievements
    WHERE status BETWEEN 200 AND 299 OR status = 400
    QUALIFY row_number() OVER (PARTITION BY account_id, steam_appid ORDER BY fetched_at DESC) = 1
), flagged AS (
    SELECT account_id, steam_appid, p.playerstats.achievements AS a,
           status BETWEEN 200 AND 299 AND coalesce(p.playerstats.success, FALSE) AND p.playerstats.achievements IS NOT NULL AS ok
    FROM counted
), counts AS (
    SELECT account_id, steam_appid, ok,
           coalesce(list_sum(list_transform(a, lambda x: coalesce(x.achieved, 0))), 0) AS completed, len(a) AS total
    FROM flagged
)
SELECT account_id, steam_appid,
       CASE WHEN ok THEN CAST(completed AS INTEGER) END AS completed_achievements,
       CASE WHEN ok THEN CAST(total AS INTEGER) END AS total_achievements,
       CASE WHEN ok AND total > 0 THEN round_even(completed * 1000.0 / total, 0) / 10 END AS achievement_progress
FROM counts
), lib AS (
    SELECT o.account_id, o.playtime, a.total_achievements, a.achievement_progress
    FROM owned o LEFT JOIN ach a USING (account_id, steam_appid)
), accounts AS (SELECT account_id FROM owned UNION SELECT account_id FROM wished)
SELECT c.account_id,
       (SELECT count(*) FROM lib l WHERE l.account_id = c.account_id) AS n_owned,
       (SELECT count(*) FROM lib l WHERE l.account_id = c.account_id AND l.playtime > 0) AS n_played,
       coalesce((SELECT sum(playtime) FROM lib l WHERE l.account_id = c.account_id) / 60, 0) AS playtime_hours,
       (SELECT count(*) FROM lib l WHERE l.account_id = c.account_id AND l.total_achievements > 0) AS n_with_achievements,
       (SELECT avg(achievement_progress) FROM lib l WHERE l.account_id = c.account_id AND l.total_achievements > 0) AS mean_achievement_progress,
       (SELECT count(*) FROM wished w WHERE w.account_id = c.account_id) AS n_wished
FROM accounts c
