SELECT label_type, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS "percent"
FROM explored_items
WHERE label_type IS NOT NULL
GROUP BY label_type
