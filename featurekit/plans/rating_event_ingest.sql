-- Distinct rating events with a valid half-star rating.
SELECT DISTINCT userId, movieId, rating, rated_at::TIMESTAMP AS rated_at FROM movie_ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
