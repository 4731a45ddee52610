SELECT DISTINCT f.id AS film_id
FROM films f JOIN gfw_ok l ON l.film_work_id = f.id JOIN changed_genres g ON g.id = l.genre_id
