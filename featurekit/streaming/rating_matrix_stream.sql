-- Final state of the streamed rating matrix.
WITH ev AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM movie_ratings WHERE rating IS NOT NULL)
SELECT userId, movieId, sum(rating) AS rating, count(*)::BIGINT AS events FROM ev GROUP BY 1, 2
