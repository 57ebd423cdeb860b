SELECT CASE WHEN days_left > 0 THEN 'before' WHEN days_left = 0 THEN 'on' ELSE 'after' END AS timing,
       count(*) AS items, 100 * count(*) / sum(count(*)) OVER () AS "percent", sum(price) AS total_value
FROM processed_items
WHERE days_left IS NOT NULL
GROUP BY timing
