WITH counts AS (
    SELECT column_name, value, count(id) AS id_count, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 100 AS "percent"
    FROM explored_items UNPIVOT (value FOR column_name IN (
        retailer_type, retailer_detail, food_type, food_detail, label_type, label_language, label_explanation))
    GROUP BY column_name, value
)
SELECT *,
       format('{} ({}%)', row_count, CAST(round_even("percent", 0) AS INTEGER)) AS bar_label,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS position
FROM counts
