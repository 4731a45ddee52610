WITH ranked AS (
  SELECT row_number() OVER (ORDER BY modified ASC NULLS LAST, id) AS rank, id, modified, count(*) OVER () AS total
  FROM changed_films
)
SELECT rank, id, modified, max(modified) OVER () AS page_max FROM ranked
WHERE (rank - 1) // 500 = (total - 1) // 500
