-- Long-form user x movie rating matrix with dense codes.
WITH ev AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM movie_ratings WHERE rating IS NOT NULL),
cells AS (SELECT userId, movieId, sum(rating) AS rating, count(*)::BIGINT AS events FROM ev GROUP BY 1, 2),
users AS (SELECT userId, (row_number() OVER (ORDER BY userId) - 1)::INTEGER AS user_code FROM (SELECT DISTINCT userId FROM cells)),
movies AS (SELECT movieId, (row_number() OVER (ORDER BY movieId) - 1)::INTEGER AS movie_code FROM (SELECT DISTINCT movieId FROM cells))
SELECT c.userId, c.movieId, u.user_code, m.movie_code, c.rating, c.events
FROM cells c JOIN users u USING (userId) JOIN movies m USING (movieId)
