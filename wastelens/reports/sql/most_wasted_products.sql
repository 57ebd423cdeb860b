SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, food_detail) AS INTEGER) AS position,
       food_detail, count(*) AS items, sum(price) AS total_value
FROM processed_items
WHERE food_detail IS NOT NULL
GROUP BY food_detail
QUALIFY position <= 10
