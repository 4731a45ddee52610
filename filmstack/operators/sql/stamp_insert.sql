SELECT DISTINCT 'film_work' AS tbl, id, TIMESTAMP '2024-01-01 00:00:00' AS created, TIMESTAMP '2024-01-01 00:00:00' AS modified FROM films
UNION ALL SELECT DISTINCT 'genre', id, TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00' FROM genres
UNION ALL SELECT DISTINCT 'person', id, TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00' FROM persons
