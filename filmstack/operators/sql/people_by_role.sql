SELECT f.id AS film_id,
       list_sort(list_distinct(array_agg(CASE WHEN c.role = 'actor' THEN {'id': c.person_id, 'name': c.full_name} END))) AS actors,
       list_sort(list_distinct(array_agg(CASE WHEN c.role = 'writer' THEN {'id': c.person_id, 'name': c.full_name} END))) AS writers
FROM films f LEFT JOIN credits c ON c.film_work_id = f.id
GROUP BY f.id
