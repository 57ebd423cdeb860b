SELECT cell_lat, cell_long, count(*) AS items, count(*) FILTER (days_left > 0) AS early_items,
       count(DISTINCT retailer_detail) AS retailers, sum(price) AS total_value
FROM located_items
GROUP BY cell_lat, cell_long
