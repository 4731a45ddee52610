WITH fields AS (
  SELECT id, 'title' AS field, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+(?:[''’.][\p{L}\p{M}\p{N}]+)*') AS toks FROM films
  UNION ALL
  SELECT id, 'description', regexp_extract_all(lower(description), '[\p{L}\p{M}\p{N}]+(?:[''’.][\p{L}\p{M}\p{N}]+)*') FROM films
)
SELECT id, field, CAST(t.pos AS INTEGER) AS pos, t.token
FROM (SELECT id, field, unnest(list_transform(range(len(toks)), lambda i: {'pos': i, 'token': toks[i + 1]})) AS t
      FROM fields WHERE toks IS NOT NULL)
