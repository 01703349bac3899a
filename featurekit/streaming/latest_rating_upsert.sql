-- Final state of the upserted current rating per user and movie.
WITH ev AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM movie_ratings WHERE rating IS NOT NULL)
SELECT userId, movieId, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at)::TIMESTAMP AS rated_at
FROM ev GROUP BY 1, 2
