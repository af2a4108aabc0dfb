-- Up to 500 catalog games per console title sharing a lowercase word, ranked.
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
), titles AS (
    SELECT DISTINCT title FROM played WHERE console IN ('ps4_game', 'ps5_native_game') AND title IS NOT NULL
), title_tokens AS (
    SELECT title, length(translate(title, '®™', '')) AS clean_len,
           unnest(list_distinct(list_filter(string_split_regex(lower(translate(title, '®™', '')), '\s+'), lambda w: w <> ''))) AS tok
    FROM titles
), name_tokens AS (
    SELECT igdb_id, name, unnest(list_distinct(list_filter(string_split_regex(lower(name), '\s+'), lambda w: w <> ''))) AS tok
    FROM catalog WHERE name IS NOT NULL
), shared AS (
    SELECT t.title, t.clean_len, n.igdb_id, n.name, CAST(count(*) AS INTEGER) AS n_shared
    FROM title_tokens t JOIN name_tokens n USING (tok)
    GROUP BY ALL
)
SELECT title, igdb_id, name, n_shared, search_rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY title ORDER BY n_shared DESC, abs(length(name) - clean_len), igdb_id) AS INTEGER) AS search_rank
    FROM shared
) WHERE search_rank <= 500
