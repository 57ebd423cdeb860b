SELECT date_collected, food_type, count(*) AS items, count(*) FILTER (days_left > 0) AS early_items,
       sum(price) AS total_value
FROM processed_items
WHERE date_collected IS NOT NULL
GROUP BY date_collected, food_type
