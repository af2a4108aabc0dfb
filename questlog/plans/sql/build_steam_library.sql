-- Owned games with achievements and store-page facts, NULL where missing.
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
), page_reviews AS (
WITH pages AS (
    SELECT steam_appid, html FROM raw_store_pages
    WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND html <> ''
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY fetched_at DESC) = 1
), found AS (
    SELECT steam_appid, unnest(regexp_extract_all(html, '<(?i:span)\s(?:[^>]*\s)?(?i:class)\s*=\s*(?:"nonresponsive_hidden responsive_reviewdesc"|''nonresponsive_hidden responsive_reviewdesc'')(?:\s[^>]*)?>([^<]*)', 1)) AS n, generate_subscripts(regexp_extract_all(html, '<(?i:span)\s(?:[^>]*\s)?(?i:class)\s*=\s*(?:"nonresponsive_hidden responsive_reviewdesc"|''nonresponsive_hidden responsive_reviewdesc'')(?:\s[^>]*)?>([^<]*)', 1), 1) AS pos
    FROM pages
), named AS (
    SELECT steam_appid, pos, replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)) AS n FROM found
), decimal_refs AS (
    SELECT steam_appid, pos, list_reduce(list_distinct(regexp_extract_all(n, '&#[0-9]{1,7};')), lambda acc, ref: replace(acc, ref, chr(CAST(substr(ref, 3, length(ref) - 3) AS INTEGER))), n) AS d FROM named
), texts AS (
    SELECT steam_appid, pos,
           regexp_replace(replace(list_reduce(list_distinct(regexp_extract_all(d, '&#[xX][0-9a-fA-F]{1,6};')), lambda acc, ref: replace(acc, ref, chr(CAST('0x' || substr(ref, 4, length(ref) - 4) AS INTEGER))), d), '&amp;', '&'),
                          '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM decimal_refs
), kept AS (
    SELECT steam_appid, row_number() OVER (PARTITION BY steam_appid ORDER BY pos) AS k,
           list_filter(string_split_regex(translate(t, ',%', ''), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: regexp_full_match(w, '[0-9]+')) AS nums
    FROM texts WHERE contains(t, '%')
), per_page AS (
    SELECT p.steam_appid, count(k.k) AS n,
           any_value(k.nums) FILTER (WHERE k.k = 1) AS first_nums,
           any_value(k.nums) FILTER (WHERE k.k = 2) AS second_nums
    FROM pages p LEFT JOIN kept k USING (steam_appid)
    GROUP BY p.steam_appid
)
SELECT steam_appid,
       CASE WHEN n = 0 THEN 0 ELSE TRY_CAST(first_nums[1] AS DOUBLE) END AS recent_reviews_percent,
       CASE WHEN n = 0 THEN 0 ELSE TRY_CAST(first_nums[2] AS INTEGER) END AS recent_reviews_count,
       CASE WHEN n = 0 THEN 0 WHEN n = 1 THEN TRY_CAST(first_nums[1] AS DOUBLE) ELSE TRY_CAST(second_nums[1] AS DOUBLE) END AS all_reviews_percent,
       CASE WHEN n = 0 THEN 0 WHEN n = 1 THEN TRY_CAST(first_nums[2] AS INTEGER) ELSE TRY_CAST(second_nums[2] AS INTEGER) END AS all_reviews_count
FROM per_page
), page_desc AS (
WITH pages AS (
    SELECT steam_appid, html FROM raw_store_pages
    WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND html <> ''
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY fetched_at DESC) = 1
), found AS (
    SELECT steam_appid, unnest(regexp_extract_all(html, '<(?i:div)\s(?:[^>]*\s)?(?i:class)\s*=\s*(?:"game_description_snippet"|''game_description_snippet'')(?:\s[^>]*)?>([^<]*)', 1)) AS n, generate_subscripts(regexp_extract_all(html, '<(?i:div)\s(?:[^>]*\s)?(?i:class)\s*=\s*(?:"game_description_snippet"|''game_description_snippet'')(?:\s[^>]*)?>([^<]*)', 1), 1) AS pos
    FROM pages
), named AS (
    SELECT steam_appid, pos, replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)) AS n FROM found
), decimal_refs AS (
    SELECT steam_appid, pos, list_reduce(list_distinct(regexp_extract_all(n, '&#[0-9]{1,7};')), lambda acc, ref: replace(acc, ref, chr(CAST(substr(ref, 3, length(ref) - 3) AS INTEGER))), n) AS d FROM named
), texts AS (
    SELECT steam_appid, pos,
           regexp_replace(replace(list_reduce(list_distinct(regexp_extract_all(d, '&#[xX][0-9a-fA-F]{1,6};')), lambda acc, ref: replace(acc, ref, chr(CAST('0x' || substr(ref, 4, length(ref) - 4) AS INTEGER))), d), '&amp;', '&'),
                          '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM decimal_refs
)
SELECT p.steam_appid, coalesce(translate(t.t, chr(13) || chr(10), ''), '') AS short_description
FROM pages p LEFT JOIN (SELECT * FROM texts WHERE pos = 1) t USING (steam_appid)
), page_tags AS (
WITH pages AS (
    SELECT steam_appid, html FROM raw_store_pages
    WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND html <> ''
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY fetched_at DESC) = 1
), found AS (
    SELECT steam_appid, unnest(regexp_extract_all(html, '<(?i:a)\s(?:[^>]*\s)?(?i:class)\s*=\s*(?:"app_tag"|''app_tag'')(?:\s[^>]*)?>([^<]*)', 1)) AS n, generate_subscripts(regexp_extract_all(html, '<(?i:a)\s(?:[^>]*\s)?(?i:class)\s*=\s*(?:"app_tag"|''app_tag'')(?:\s[^>]*)?>([^<]*)', 1), 1) AS pos
    FROM pages
), named AS (
    SELECT steam_appid, pos, replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)) AS n FROM found
), decimal_refs AS (
    SELECT steam_appid, pos, list_reduce(list_distinct(regexp_extract_all(n, '&#[0-9]{1,7};')), lambda acc, ref: replace(acc, ref, chr(CAST(substr(ref, 3, length(ref) - 3) AS INTEGER))), n) AS d FROM named
), texts AS (
    SELECT steam_appid, pos,
           regexp_replace(replace(list_reduce(list_distinct(regexp_extract_all(d, '&#[xX][0-9a-fA-F]{1,6};')), lambda acc, ref: replace(acc, ref, chr(CAST('0x' || substr(ref, 4, length(ref) - 4) AS INTEGER))), d), '&amp;', '&'),
                          '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM decimal_refs
)
SELECT p.steam_appid, coalesce(list(t.t ORDER BY t.pos) FILTER (WHERE t.t IS NOT NULL), []::VARCHAR[]) AS tags
FROM pages p LEFT JOIN texts t USING (steam_appid)
GROUP BY p.steam_appid
), pages_all AS (SELECT * FROM page_reviews JOIN page_desc USING (steam_appid) JOIN page_tags USING (steam_appid))
SELECT o.account_id, o.steam_appid, o.title, o.owned, o.playtime, o.last_played,
       a.achievement_progress, a.completed_achievements, a.total_achievements, p.recent_reviews_percent, p.recent_reviews_count, p.all_reviews_percent, p.all_reviews_count, p.short_description, p.tags
FROM owned o LEFT JOIN ach a USING (account_id, steam_appid) LEFT JOIN pages_all p USING (steam_appid)
