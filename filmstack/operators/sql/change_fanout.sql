SELECT 'genre' AS tbl, g.id,
       (SELECT count(DISTINCT l.film_work_id) FROM gfw_ok l JOIN films f ON f.id = l.film_work_id
        WHERE l.genre_id = g.id) AS films
FROM changed_genres g
UNION ALL
SELECT 'person', p.id,
       (SELECT count(DISTINCT l.film_work_id) FROM pfw_ok l JOIN films f ON f.id = l.film_work_id
        WHERE l.person_id = p.id)
FROM changed_persons p
