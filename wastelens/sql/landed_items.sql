-- The well-formed records of all sheets as raw items, with their file and line.
WITH cells AS (
    SELECT file_id, line_no, unnest(header_names) AS name, nullif(unnest(fields), '') AS text
    FROM sheet_lines JOIN sheet_headers USING (file_id)
    WHERE line_no <> 1 AND line_text <> '' AND len(fields) = len(header_names)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM cells
)
SELECT file_id, line_no,
       max(whole) FILTER (name = 'id') AS id,
       max(text) FILTER (name = 'image_id') AS image_id,
       max(text) FILTER (name = 'date_collected') AS date_collected,
       max(text) FILTER (name = 'retailer_type') AS retailer_type,
       max(text) FILTER (name = 'retailer_detail') AS retailer_detail,
       max(text) FILTER (name = 'food_type') AS food_type,
       max(text) FILTER (name = 'food_detail') AS food_detail,
       max(text) FILTER (name = 'label_type') AS label_type,
       max(text) FILTER (name = 'label_language') AS label_language,
       max(text) FILTER (name = 'label_date') AS label_date,
       max(number) FILTER (name = 'approximate_dollar_value') AS approximate_dollar_value,
       max(number) FILTER (name = 'collection_lat') AS collection_lat,
       max(number) FILTER (name = 'collection_long') AS collection_long,
       max(text) FILTER (name = 'label_explanation') AS label_explanation
FROM typed
GROUP BY file_id, line_no
