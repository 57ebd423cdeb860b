SELECT retailer_detail, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, retailer_detail) AS INTEGER) AS position
FROM explored_items
WHERE retailer_detail IS NOT NULL
GROUP BY retailer_detail
QUALIFY position <= 10
