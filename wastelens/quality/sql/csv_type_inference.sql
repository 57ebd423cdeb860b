WITH names AS (
    SELECT file_id, generate_subscripts(header_names, 1) AS position, unnest(header_names) AS column_name
    FROM sheet_headers
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS text
    FROM sheet_lines JOIN sheet_headers USING (file_id)
    WHERE line_no <> 1 AND line_text <> '' AND len(fields) = len(header_names)
)
SELECT file_id, CAST(position AS INTEGER) AS position, column_name, count(text) AS filled,
       CASE WHEN count(text) = 0 THEN 'void'
            WHEN bool_and(regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001')
             AND count(try_cast(text AS DATE)) = count(text) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM names LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, names.position, column_name
