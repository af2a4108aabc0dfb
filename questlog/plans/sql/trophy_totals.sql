-- First trophy set of each key's latest usable response.
WITH counted AS (
    SELECT account_id, ps_np_title_id,
           from_json(body, '{"titles":[{"trophyTitles":[{"npCommunicationId":"VARCHAR","progress":"DOUBLE","earnedTrophies":{"bronze":"INTEGER","silver":"INTEGER","gold":"INTEGER","platinum":"INTEGER"},"definedTrophies":{"bronze":"INTEGER","silver":"INTEGER","gold":"INTEGER","platinum":"INTEGER"}}]}]}') AS b
    FROM raw_trophies
    WHERE status BETWEEN 200 AND 299 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY account_id, ps_np_title_id ORDER BY fetched_at DESC) = 1
), sets AS (
    SELECT account_id, ps_np_title_id, b.titles[1].trophyTitles[1] AS s FROM counted
)
SELECT account_id, ps_np_title_id,
       s.npCommunicationId AS ps_np_comm_id,
       s.progress AS trophy_weighted_progress,
       CAST(s.earnedTrophies.bronze + s.earnedTrophies.silver + s.earnedTrophies.gold + s.earnedTrophies.platinum AS INTEGER) AS completed_trophies,
       CAST(s.definedTrophies.bronze + s.definedTrophies.silver + s.definedTrophies.gold + s.definedTrophies.platinum AS INTEGER) AS total_trophies
FROM sets
