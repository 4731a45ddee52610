WITH c AS (
  SELECT DISTINCT c.film_work_id, c.person_id, c.full_name, c.role
  FROM credits c JOIN films f ON f.id = c.film_work_id
), per AS (
  SELECT person_id, full_name, count(*) AS credits, count(DISTINCT film_work_id) AS films FROM c
  GROUP BY person_id, full_name
)
SELECT CAST(rank AS INTEGER) AS rank, person_id, full_name, credits, films, share FROM (
  SELECT row_number() OVER (ORDER BY credits DESC, person_id) AS rank, person_id, full_name, credits, films,
         credits / (SELECT count(*) FROM c) AS share
  FROM per
) WHERE rank <= 100
