SELECT retailer_detail,
       CAST(row_number() OVER (PARTITION BY retailer_detail ORDER BY count(*) DESC, food_detail) AS INTEGER)
           AS position,
       food_detail, count(*) AS items,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY retailer_detail) AS "percent"
FROM processed_items
WHERE retailer_detail IS NOT NULL AND food_detail IS NOT NULL
GROUP BY retailer_detail, food_detail
QUALIFY position <= 3
