SELECT DISTINCT f.id AS film_id, c.person_id, c.full_name, c.role
FROM films f LEFT JOIN credits c ON c.film_work_id = f.id
