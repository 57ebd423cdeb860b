WITH visits AS (
    SELECT retailer_detail, date_collected, count(*) FILTER (days_left > 0) AS early_items,
           row_number() OVER (PARTITION BY retailer_detail ORDER BY date_collected) AS visit_no
    FROM processed_items
    WHERE retailer_detail IS NOT NULL AND date_collected IS NOT NULL
    GROUP BY retailer_detail, date_collected
), early AS (
    SELECT *, visit_no - row_number() OVER (PARTITION BY retailer_detail ORDER BY date_collected) AS streak
    FROM visits
    WHERE early_items > 0
)
SELECT retailer_detail, min(date_collected) AS first_day, max(date_collected) AS last_day,
       count(*) AS visits, CAST(sum(early_items) AS BIGINT) AS early_items
FROM early
GROUP BY retailer_detail, streak
HAVING count(*) >= 3
