WITH priced AS (
    SELECT id, food_detail, price FROM processed_items WHERE food_detail IS NOT NULL AND price IS NOT NULL
), medians AS (
    SELECT food_detail, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_value
    FROM priced
    GROUP BY food_detail
    HAVING count(*) >= 5
)
SELECT id, food_detail, price AS approximate_dollar_value, median_value,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price > 10 * median_value THEN 'too_high'
            WHEN 10 * price < median_value THEN 'too_low' END AS reason
FROM priced JOIN medians USING (food_detail)
WHERE reason IS NOT NULL
