SELECT CAST(rank AS INTEGER) AS rank, id, title FROM (
  SELECT row_number() OVER (ORDER BY title, id) AS rank, id, title FROM films
) WHERE rank <= 100
