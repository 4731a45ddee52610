SELECT f.id AS film_id,
       nullif(list_sort(list_distinct(array_agg(CASE WHEN c.role = 'actor' THEN c.full_name END))), []) AS actors_names,
       nullif(list_sort(list_distinct(array_agg(CASE WHEN c.role = 'writer' THEN c.full_name END))), []) AS writers_names,
       nullif(list_sort(list_distinct(array_agg(CASE WHEN c.role = 'director' THEN c.full_name END))), []) AS directors_names
FROM films f LEFT JOIN credits c ON c.film_work_id = f.id
GROUP BY f.id
