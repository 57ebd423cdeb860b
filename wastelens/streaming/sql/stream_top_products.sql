SELECT food_type,
       CAST(row_number() OVER (PARTITION BY food_type ORDER BY count(*) DESC, food_detail) AS INTEGER) AS position,
       food_detail, count(*) AS items
FROM processed_items
WHERE food_type IS NOT NULL AND food_detail IS NOT NULL
GROUP BY food_type, food_detail
QUALIFY position <= 5
