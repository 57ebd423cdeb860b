SELECT food_detail, count(*) AS items, min(days_left) AS min_days,
       quantile_cont(days_left, 0.25) AS q1_days,
       quantile_cont(days_left, 0.5) AS median_days,
       quantile_cont(days_left, 0.75) AS q3_days,
       max(days_left) AS max_days
FROM processed_items
WHERE food_detail IS NOT NULL AND days_left IS NOT NULL
GROUP BY food_detail
