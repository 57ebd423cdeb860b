WITH daily AS (
    SELECT date_collected, count(*) AS items, sum(price) AS total_value
    FROM processed_items
    WHERE date_collected IS NOT NULL
    GROUP BY date_collected
), calendar AS (
    SELECT CAST(unnest(generate_series(min(date_collected), max(date_collected), INTERVAL 1 DAY)) AS DATE)
        AS date_collected
    FROM daily
), filled AS (
    SELECT date_collected, coalesce(items, 0) AS items, total_value
    FROM calendar LEFT JOIN daily USING (date_collected)
)
SELECT *,
       avg(items) OVER (ORDER BY date_collected ROWS 6 PRECEDING) AS mean_items_7d,
       CAST(sum(items) OVER (ORDER BY date_collected) AS BIGINT) AS running_items
FROM filled
