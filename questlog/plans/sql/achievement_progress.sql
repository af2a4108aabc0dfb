-- Achievement counts and percent from each key's latest 2xx or 400 response.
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
