WITH hexed AS (
  SELECT 'film_work' AS tbl, id,
    [CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'id' END,
     CASE WHEN title IS NULL THEN 'title' END,
     CASE WHEN type IS NULL THEN 'type' END,
     CASE WHEN coalesce(isnan(rating), false) THEN 'rating' END] AS r
  FROM film_work
  UNION ALL
  SELECT 'genre', id,
    [CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'id' END,
     CASE WHEN name IS NULL THEN 'name' END]
  FROM genre
  UNION ALL
  SELECT 'person', id,
    [CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'id' END,
     CASE WHEN full_name IS NULL THEN 'full_name' END]
  FROM person
  UNION ALL
  SELECT 'genre_film_work', id,
    [CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'id' END,
     CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(genre_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'genre_id' END,
     CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(film_work_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'film_work_id' END]
  FROM genre_film_work
  UNION ALL
  SELECT 'person_film_work', id,
    [CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'id' END,
     CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(person_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'person_id' END,
     CASE WHEN NOT coalesce(regexp_full_match(lower(replace(regexp_replace(replace(replace(film_work_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')), '[0-9a-f]{32}'), false) THEN 'film_work_id' END,
     CASE WHEN role IS NULL OR role NOT IN ('actor', 'director', 'writer') THEN 'role' END]
  FROM person_film_work
)
SELECT tbl, reason, count(*) AS rows
FROM (SELECT tbl, unnest(list_filter(r, lambda x: x IS NOT NULL)) AS reason FROM hexed)
GROUP BY tbl, reason
