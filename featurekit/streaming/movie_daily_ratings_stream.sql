-- Final state of the streamed per-movie daily counts.
WITH ev AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM movie_ratings WHERE rating IS NOT NULL)
SELECT movieId, rated_at::DATE AS day, count(*)::BIGINT AS events, avg(rating) AS mean_rating FROM ev GROUP BY 1, 2
