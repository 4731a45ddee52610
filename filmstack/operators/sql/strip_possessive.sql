WITH toks AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(description, '')),
                                            '[\p{L}\p{M}\p{N}]+(?:[''’.][\p{L}\p{M}\p{N}]+)*')) AS token
  FROM films
)
SELECT token, regexp_replace(token, '[''’]s$', '') AS stripped FROM toks
