SELECT trim(lower(label_type), ' ') AS label_type, trim(lower(label_language), ' ') AS label_language,
       count(*) AS items,
       count(*) FILTER (days_left > 0) AS before_items,
       count(*) FILTER (days_left = 0) AS on_items,
       count(*) FILTER (days_left < 0) AS after_items,
       avg(days_left) FILTER (days_left > 0) AS mean_days_early,
       sum(price) FILTER (days_left > 0) AS early_value
FROM processed_items
WHERE days_left IS NOT NULL
GROUP BY 1, 2
