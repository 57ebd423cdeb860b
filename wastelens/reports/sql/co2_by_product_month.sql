WITH factors AS (
    SELECT trim(lower(product), ' ') AS product, valid_from, arg_max(kg_co2e_per_dollar, factor_id) AS factor
    FROM emission_factors
    WHERE product IS NOT NULL AND valid_from IS NOT NULL AND isfinite(kg_co2e_per_dollar)
    GROUP BY 1, 2
), named AS (
    SELECT trim(lower(food_detail), ' ') AS product, date_collected, price
    FROM processed_items
    WHERE date_collected IS NOT NULL AND food_detail IS NOT NULL
)
SELECT CAST(date_trunc('month', date_collected) AS DATE) AS month_start, n.product,
       count(*) AS items, count(price * factor) AS covered_items, sum(price * factor) AS kg_co2e
FROM named n ASOF LEFT JOIN factors f ON n.product = f.product AND n.date_collected >= f.valid_from
GROUP BY ALL
