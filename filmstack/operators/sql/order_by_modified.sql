SELECT row_number() OVER (ORDER BY modified ASC NULLS LAST, id) AS rank, id, modified FROM films
