WITH months AS (
    SELECT CAST(date_trunc('month', date_collected) AS DATE) AS month_start, food_type, count(*) AS items
    FROM processed_items
    WHERE date_collected IS NOT NULL AND food_type IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, 100 * m.items / sum(m.items) OVER (PARTITION BY m.month_start) AS "percent",
       coalesce(p.items, 0) AS previous_items, 100 * (m.items - p.items) / p.items AS change_percent
FROM months m
LEFT JOIN months p ON p.food_type = m.food_type AND p.month_start + INTERVAL 1 MONTH = m.month_start
