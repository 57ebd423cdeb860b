SELECT if(grouping(retailer_type) = 1, 'all', 'retailer_type') AS scope, retailer_type,
       count(*) AS items, count(price) AS priced_items, avg(price) AS mean_value
FROM processed_items
GROUP BY ROLLUP (retailer_type)
