SELECT food_type, count(*) AS items, 100 * count(*) / sum(count(*)) OVER () AS "percent", sum(price) AS total_value
FROM processed_items
WHERE food_type IS NOT NULL
GROUP BY food_type
