WITH cells AS (
    SELECT column_name, value, sign(days_left) AS timing, count(*) AS observed
    FROM processed_items UNPIVOT (value FOR column_name IN (
        retailer_type, retailer_detail, food_type, food_detail, label_type, label_language))
    WHERE days_left IS NOT NULL
    GROUP BY ALL
), by_value AS (
    SELECT column_name, value, sum(observed) AS value_items FROM cells GROUP BY ALL
), by_timing AS (
    SELECT column_name, timing, sum(observed) / sum(sum(observed)) OVER (PARTITION BY column_name) AS share
    FROM cells
    GROUP BY column_name, timing
), tested AS (
    SELECT column_name, CAST(coalesce(sum(observed), 0) AS BIGINT) AS items,
           count(DISTINCT value) AS categories, CAST(count(DISTINCT timing) AS INTEGER) AS timings,
           sum(pow(coalesce(observed, 0) - value_items * share, 2) / (value_items * share)) AS statistic
    FROM unnest(['retailer_type', 'retailer_detail', 'food_type', 'food_detail', 'label_type', 'label_language'])
        AS names(column_name)
    LEFT JOIN by_value USING (column_name)
    LEFT JOIN by_timing USING (column_name)
    LEFT JOIN cells USING (column_name, value, timing)
    GROUP BY column_name
)
SELECT column_name, items, categories, timings,
       CASE WHEN least(categories, timings) > 1 THEN statistic END AS chi_square,
       sqrt(chi_square / (items * (least(categories, timings) - 1))) AS cramers_v
FROM tested
