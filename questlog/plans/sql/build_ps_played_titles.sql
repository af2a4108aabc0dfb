-- PS4 and PS5 titles with first-set trophy totals.
WITH played AS (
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
), troph AS (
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
)
SELECT p.account_id, p.ps_np_title_id, t.ps_np_comm_id, p.title, p.console, p.playtime,
       t.trophy_weighted_progress, t.completed_trophies, t.total_trophies, p.first_played, p.last_played, p.genres
FROM played p LEFT JOIN troph t USING (account_id, ps_np_title_id)
WHERE p.console IN ('ps4_game', 'ps5_native_game')
