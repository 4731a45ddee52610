SELECT DISTINCT f.id AS film_id, t.genre_id, t.name
FROM films f LEFT JOIN tagged t ON t.film_work_id = f.id
