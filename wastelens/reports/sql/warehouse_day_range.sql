SELECT date_collected, food_type, count(*) AS items, sum(price) AS total_value
FROM processed_items
WHERE date_collected BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
GROUP BY date_collected, food_type
