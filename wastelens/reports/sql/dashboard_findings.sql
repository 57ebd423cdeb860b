WITH leader AS (
    SELECT food_detail, count(*) AS items
    FROM processed_items
    WHERE food_detail IS NOT NULL
    GROUP BY food_detail
    ORDER BY items DESC, food_detail
    LIMIT 1
)
SELECT count(*) AS items,
       (SELECT food_detail FROM leader) AS top_product,
       (SELECT items FROM leader) AS top_product_items,
       avg(price) AS mean_value,
       100 * avg(CAST(days_left = 0 AS INTEGER)) AS on_day_percent,
       100 * avg(CAST(days_left > 0 AS INTEGER)) AS early_percent,
       100 * avg(CAST(food_type = 'Perishable' AS INTEGER)) AS perishable_percent
FROM processed_items
