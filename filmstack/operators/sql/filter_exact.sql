WITH req AS (
  SELECT DISTINCT ON (query_id) query_id, genre, CAST(min_rating AS FLOAT) AS lo, CAST(max_rating AS FLOAT) AS hi
  FROM search_queries
  WHERE collection = 'movies' AND (genre IS NOT NULL OR min_rating IS NOT NULL OR max_rating IS NOT NULL)
), docs AS (
  SELECT f.id, CAST(f.rating AS FLOAT) AS r, list_distinct(array_agg(t.name)) AS genres
  FROM films f LEFT JOIN tagged t ON t.film_work_id = f.id GROUP BY f.id, f.rating
)
SELECT q.query_id, count(d.id) AS hits
FROM req q LEFT JOIN docs d
  ON (q.genre IS NULL OR list_contains(d.genres, q.genre))
 AND (q.lo IS NULL OR d.r >= q.lo) AND (q.hi IS NULL OR d.r <= q.hi)
GROUP BY q.query_id
