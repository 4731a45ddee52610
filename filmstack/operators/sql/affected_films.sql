WITH by_genre AS (
  SELECT DISTINCT l.film_work_id AS id FROM gfw_ok l JOIN changed_genres g ON g.id = l.genre_id
), by_person AS (
  SELECT DISTINCT l.film_work_id AS id FROM pfw_ok l JOIN changed_persons p ON p.id = l.person_id
)
SELECT f.id AS film_id,
       f.id IN (SELECT id FROM changed_films) AS via_film,
       f.id IN (SELECT id FROM by_genre) AS via_genre,
       f.id IN (SELECT id FROM by_person) AS via_person
FROM films f
WHERE f.id IN (SELECT id FROM changed_films) OR f.id IN (SELECT id FROM by_genre)
   OR f.id IN (SELECT id FROM by_person)
