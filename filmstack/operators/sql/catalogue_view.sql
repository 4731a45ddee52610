-- Catalogue view: valid rows, canonical ids, newest version per entity id,
-- links whose referenced entity is in the view.  Canonical form: delete
-- 'urn:' and 'uuid:', strip braces at both ends, delete hyphens, require 32
-- hex digits, lower case, group 8-4-4-4-12.
fw_raw AS (
  SELECT *, row_number() OVER () AS pos,
    lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hx
  FROM film_work
),
fw_ok AS (
  SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS cid, *
  FROM fw_raw
  WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND title IS NOT NULL AND type IS NOT NULL
    AND NOT coalesce(isnan(rating), false)
),
films AS (
  SELECT cid AS id, title, description, type, rating, modified FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY modified DESC NULLS LAST, pos DESC) AS rn FROM fw_ok
  ) WHERE rn = 1
),
g_raw AS (
  SELECT *, row_number() OVER () AS pos,
    lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hx
  FROM genre
),
genres AS (
  SELECT cid AS id, name, description, modified FROM (
    SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS cid, *,
      row_number() OVER (PARTITION BY hx ORDER BY modified DESC NULLS LAST, pos DESC) AS rn
    FROM g_raw WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND name IS NOT NULL
  ) WHERE rn = 1
),
p_raw AS (
  SELECT *, row_number() OVER () AS pos,
    lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hx
  FROM person
),
persons AS (
  SELECT cid AS id, full_name, modified FROM (
    SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS cid, *,
      row_number() OVER (PARTITION BY hx ORDER BY modified DESC NULLS LAST, pos DESC) AS rn
    FROM p_raw WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND full_name IS NOT NULL
  ) WHERE rn = 1
),
gfw_hex AS (
  SELECT
    lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hx,
    lower(replace(regexp_replace(replace(replace(genre_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hg,
    lower(replace(regexp_replace(replace(replace(film_work_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hf
  FROM genre_film_work
),
gfw_ok AS (
  SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id,
         regexp_replace(hg, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS genre_id,
         regexp_replace(hf, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS film_work_id
  FROM gfw_hex
  WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND regexp_full_match(hg, '[0-9a-f]{32}')
    AND regexp_full_match(hf, '[0-9a-f]{32}')
),
pfw_hex AS (
  SELECT role,
    lower(replace(regexp_replace(replace(replace(id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hx,
    lower(replace(regexp_replace(replace(replace(person_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hp,
    lower(replace(regexp_replace(replace(replace(film_work_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', '')) AS hf
  FROM person_film_work
),
pfw_ok AS (
  SELECT regexp_replace(hx, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS id,
         regexp_replace(hp, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS person_id,
         regexp_replace(hf, '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS film_work_id,
         role
  FROM pfw_hex
  WHERE regexp_full_match(hx, '[0-9a-f]{32}') AND regexp_full_match(hp, '[0-9a-f]{32}')
    AND regexp_full_match(hf, '[0-9a-f]{32}') AND role IN ('actor', 'director', 'writer')
),
credits AS (
  SELECT l.film_work_id, l.person_id, p.full_name, l.role
  FROM pfw_ok l JOIN persons p ON p.id = l.person_id
),
tagged AS (
  SELECT l.film_work_id, l.genre_id, g.name
  FROM gfw_ok l JOIN genres g ON g.id = l.genre_id
),
cur AS (
  SELECT key, arg_max(modified, saved_at) AS c FROM sync_state GROUP BY key
),
changed_films AS (
  SELECT id, modified FROM films
  WHERE coalesce(modified > (SELECT c FROM cur WHERE key = 'film_work_modified'),
                 (SELECT c FROM cur WHERE key = 'film_work_modified') IS NULL)
),
changed_genres AS (
  SELECT id, modified FROM genres
  WHERE coalesce(modified > (SELECT c FROM cur WHERE key = 'genre_modified'),
                 (SELECT c FROM cur WHERE key = 'genre_modified') IS NULL)
),
changed_persons AS (
  SELECT id, modified FROM persons
  WHERE coalesce(modified > (SELECT c FROM cur WHERE key = 'person_modified'),
                 (SELECT c FROM cur WHERE key = 'person_modified') IS NULL)
)
