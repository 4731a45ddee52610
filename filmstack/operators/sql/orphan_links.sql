WITH parent_ids AS (
  SELECT 'film_work' AS tbl, cid AS id FROM fw_ok
  UNION SELECT 'genre', regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5')
        FROM g_raw WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND name IS NOT NULL
  UNION SELECT 'person', regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5')
        FROM p_raw WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND full_name IS NOT NULL
), refs AS (
  SELECT 'genre_film_work' AS tbl, id, 'film_work_id' AS col, film_work_id AS ref, 'film_work' AS parent FROM gfw_ok
  UNION ALL SELECT 'genre_film_work', id, 'genre_id', genre_id, 'genre' FROM gfw_ok
  UNION ALL SELECT 'person_film_work', id, 'film_work_id', film_work_id, 'film_work' FROM pfw_ok
  UNION ALL SELECT 'person_film_work', id, 'person_id', person_id, 'person' FROM pfw_ok
)
SELECT DISTINCT r.tbl, r.id, r.col, r.ref
FROM refs r LEFT JOIN parent_ids p ON p.tbl = r.parent AND p.id = r.ref
WHERE p.id IS NULL
