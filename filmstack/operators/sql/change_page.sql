WITH page AS (
  SELECT row_number() OVER (ORDER BY modified ASC NULLS LAST, id) AS rank, id, modified
  FROM changed_films ORDER BY modified ASC NULLS LAST, id LIMIT 500
)
SELECT rank, id, modified, max(modified) OVER () AS page_max FROM page
