WITH layouts AS (
    SELECT header_names, count(*) AS files, min(received_at) AS first_received, max(received_at) AS last_received,
           ['id', 'image_id', 'date_collected', 'retailer_type', 'retailer_detail', 'food_type', 'food_detail',
            'label_type', 'label_language', 'label_date', 'approximate_dollar_value', 'collection_lat',
            'collection_long', 'label_explanation'] AS expected
    FROM sheet_headers
    GROUP BY header_names
)
SELECT * EXCLUDE (expected),
       [name FOR name IN expected IF NOT list_contains(header_names, name)] AS missing_columns,
       [name FOR name IN header_names IF NOT list_contains(expected, name)] AS extra_columns
FROM layouts
