-- Each person's latest rating of each game and the number of distinct ratings.
SELECT account_id, igdb_id,
       arg_max(personal_rating, rated_at) AS personal_rating,
       max(rated_at) AS rated_at,
       count(DISTINCT rated_at) AS n_ratings
FROM ratings
GROUP BY account_id, igdb_id
