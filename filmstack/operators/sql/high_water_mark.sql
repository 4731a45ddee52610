WITH keys(key, tbl) AS (
  VALUES ('film_work_modified', 'film_work'), ('genre_modified', 'genre'), ('person_modified', 'person'),
         ('genres_table', 'genre'), ('persons_table', 'person')
), rows AS (
  SELECT 'film_work' AS tbl, modified FROM films UNION ALL
  SELECT 'genre', modified FROM genres UNION ALL
  SELECT 'person', modified FROM persons
)
SELECT k.key,
       coalesce((SELECT max(r.modified) FROM rows r WHERE r.tbl = k.tbl
                 AND coalesce(r.modified > cur.c, cur.c IS NULL)), cur.c) AS modified
FROM keys k LEFT JOIN cur ON cur.key = k.key
