WITH g_ok AS (
  SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id, name
  FROM g_raw WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND name IS NOT NULL
), p_ok AS (
  SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id, full_name
  FROM p_raw WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND full_name IS NOT NULL
)
SELECT 'film_work.id' AS "constraint", cid AS key_value, count(*) AS rows FROM fw_ok GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'genre.id', id, count(*) FROM g_ok GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre.name', name, count(*) FROM g_ok GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'person.id', id, count(*) FROM p_ok GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person.full_name', full_name, count(*) FROM p_ok GROUP BY full_name HAVING count(*) > 1
UNION ALL SELECT 'genre_film_work.id', id, count(*) FROM gfw_ok GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_film_work.film_work_id,genre_id', film_work_id || '|' || genre_id, count(*)
          FROM gfw_ok GROUP BY film_work_id, genre_id HAVING count(*) > 1
UNION ALL SELECT 'person_film_work.id', id, count(*) FROM pfw_ok GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person_film_work.film_work_id,person_id,role', film_work_id || '|' || person_id || '|' || role, count(*)
          FROM pfw_ok GROUP BY film_work_id, person_id, role HAVING count(*) > 1
