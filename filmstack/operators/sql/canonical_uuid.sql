WITH raw_values AS (
  SELECT id AS raw FROM film_work UNION SELECT id FROM genre UNION SELECT id FROM person
  UNION SELECT id FROM genre_film_work UNION SELECT genre_id FROM genre_film_work
  UNION SELECT film_work_id FROM genre_film_work UNION SELECT id FROM person_film_work
  UNION SELECT person_id FROM person_film_work UNION SELECT film_work_id FROM person_film_work
), hexed AS (
  SELECT raw, lower(replace(regexp_replace(replace(replace(raw, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hx
  FROM raw_values WHERE raw IS NOT NULL
)
SELECT raw, CASE WHEN regexp_full_match(hx, '[0-9a-f]{32}')
                 THEN regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS canonical
FROM hexed
