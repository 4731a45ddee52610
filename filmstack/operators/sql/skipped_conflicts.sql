WITH ordered AS (
  SELECT cid AS id, title, description, type, rating, pos,
         first_value(title) OVER w AS k_title, first_value(description) OVER w AS k_description,
         first_value(type) OVER w AS k_type, first_value(rating) OVER w AS k_rating,
         row_number() OVER w AS rn
  FROM fw_ok
  WINDOW w AS (PARTITION BY cid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT id, k_title AS kept_title, title AS skipped_title
FROM ordered
WHERE rn > 1 AND (title IS DISTINCT FROM k_title OR description IS DISTINCT FROM k_description
                  OR type IS DISTINCT FROM k_type OR rating IS DISTINCT FROM k_rating)
