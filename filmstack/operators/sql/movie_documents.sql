-- Flat join of films, credits and genre tags, then distinct aggregation.
SELECT f.id,
       f.rating AS imdb_rating,
       list_sort(list_distinct(array_agg(t.name))) AS genre,
       f.title,
       f.description,
       list_sort(list_distinct(array_agg(CASE WHEN c.role = 'director' THEN c.full_name END))) AS director,
       nullif(list_sort(list_distinct(array_agg(CASE WHEN c.role = 'actor' THEN c.full_name END))), []) AS actors_names,
       nullif(list_sort(list_distinct(array_agg(CASE WHEN c.role = 'writer' THEN c.full_name END))), []) AS writers_names,
       list_sort(list_distinct(array_agg(CASE WHEN c.role = 'actor' THEN {'id': c.person_id, 'name': c.full_name} END))) AS actors,
       list_sort(list_distinct(array_agg(CASE WHEN c.role = 'writer' THEN {'id': c.person_id, 'name': c.full_name} END))) AS writers
FROM films f
LEFT JOIN credits c ON c.film_work_id = f.id
LEFT JOIN tagged t ON t.film_work_id = f.id
GROUP BY f.id, f.rating, f.title, f.description
