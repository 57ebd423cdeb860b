WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY retailer_detail, retailer_type) AS type_items
    FROM processed_items
    WHERE retailer_detail IS NOT NULL
)
SELECT retailer_detail,
       first(retailer_type ORDER BY type_items DESC, retailer_type) FILTER (retailer_type IS NOT NULL)
           AS retailer_type,
       count(*) AS items,
       count(DISTINCT date_collected) AS visit_days, count(DISTINCT food_detail) AS products,
       min(date_collected) AS first_day, max(date_collected) AS last_day,
       count(*) FILTER (days_left > 0) AS early_items,
       sum(price) AS total_value, sum(price) FILTER (days_left > 0) AS early_value
FROM typed
GROUP BY retailer_detail
