SELECT 'film_work' AS tbl, id, modified FROM changed_films
UNION ALL SELECT 'genre', id, modified FROM changed_genres
UNION ALL SELECT 'person', id, modified FROM changed_persons
