WITH spellings AS (
    SELECT column_name, value, count(*) AS uses,
           trim(regexp_replace(lower(value), '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ') AS folded
    FROM waste_raw UNPIVOT (value FOR column_name IN (
        retailer_type, retailer_detail, food_type, food_detail, label_type, label_language))
    GROUP BY column_name, value
)
SELECT column_name, folded, count(*) AS spellings, CAST(sum(uses) AS BIGINT) AS row_count,
       first(value ORDER BY uses DESC, value) AS commonest, max(uses) AS commonest_rows
FROM spellings
WHERE folded <> ''
GROUP BY column_name, folded
HAVING count(*) > 1
