WITH texts AS (
    SELECT column_name, count(*) - count(value) AS null_rows,
           count(*) FILTER (regexp_full_match(value, '[ \t\r\n]*')) AS blank_rows,
           count(*) FILTER (regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$') AND regexp_matches(value, '[^ \t\r\n]'))
               AS padded_rows,
           CAST(max(length(value)) AS INTEGER) AS max_length
    FROM waste_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        image_id, date_collected, retailer_type, retailer_detail, food_type, food_detail, label_type,
        label_language, label_date, label_explanation))
    GROUP BY column_name
), numbers AS (
    SELECT column_name, count(*) - count(value) AS null_rows,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM waste_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, approximate_dollar_value, collection_lat, collection_long))
    GROUP BY column_name
)
SELECT column_name, coalesce(texts.null_rows, numbers.null_rows, 0) AS null_rows,
       CASE WHEN column_type = 'VARCHAR' THEN coalesce(blank_rows, 0) END AS blank_rows,
       CASE WHEN column_type = 'VARCHAR' THEN coalesce(padded_rows, 0) END AS padded_rows,
       max_length, min_value, max_value
FROM (DESCRIBE waste_raw) LEFT JOIN texts USING (column_name) LEFT JOIN numbers USING (column_name)
