SELECT f.id AS film_id, list_sort(list_distinct(array_agg(t.name))) AS genre
FROM films f LEFT JOIN tagged t ON t.film_work_id = f.id
GROUP BY f.id
