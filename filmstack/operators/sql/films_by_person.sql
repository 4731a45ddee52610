SELECT DISTINCT f.id AS film_id
FROM films f JOIN pfw_ok l ON l.film_work_id = f.id JOIN changed_persons p ON p.id = l.person_id
