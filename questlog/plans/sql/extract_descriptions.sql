-- First snippet div's direct text, decoded and stripped, CR and LF deleted; '' if none.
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
