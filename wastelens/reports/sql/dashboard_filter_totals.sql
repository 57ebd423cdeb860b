SELECT CAST(grouping(month_start, retailer_type, food_type, label_type) AS INTEGER) AS unfiltered,
       month_start, retailer_type, food_type, label_type,
       count(*) AS items, count(*) FILTER (days_left > 0) AS early_items,
       count(DISTINCT retailer_detail) AS retailers, sum(price) AS total_value
FROM (SELECT *, CAST(date_trunc('month', date_collected) AS DATE) AS month_start FROM processed_items)
GROUP BY CUBE (month_start, retailer_type, food_type, label_type)
HAVING count(*) > 0
