WITH d AS (
  SELECT f.id,
         list_sort(list_distinct(array_agg(t.name))) AS genre,
         list_distinct(array_agg(CASE WHEN c.role = 'director' THEN c.full_name END)) AS director,
         list_distinct(array_agg(CASE WHEN c.role = 'actor' THEN c.full_name END)) AS actors,
         list_distinct(array_agg(CASE WHEN c.role = 'writer' THEN c.full_name END)) AS writers
  FROM films f LEFT JOIN credits c ON c.film_work_id = f.id LEFT JOIN tagged t ON t.film_work_id = f.id
  GROUP BY f.id
)
SELECT id, field, state FROM (
  SELECT id, 'genre' AS field, CASE WHEN len(genre) = 0 THEN 'empty' ELSE 'filled' END AS state FROM d
  UNION ALL SELECT id, 'director', CASE WHEN len(director) = 0 THEN 'empty' ELSE 'filled' END FROM d
  UNION ALL SELECT id, 'actors_names', CASE WHEN len(actors) = 0 THEN 'null' ELSE 'filled' END FROM d
  UNION ALL SELECT id, 'writers_names', CASE WHEN len(writers) = 0 THEN 'null' ELSE 'filled' END FROM d
  UNION ALL SELECT id, 'actors', CASE WHEN len(actors) = 0 THEN 'empty' ELSE 'filled' END FROM d
  UNION ALL SELECT id, 'writers', CASE WHEN len(writers) = 0 THEN 'empty' ELSE 'filled' END FROM d
)
