WITH versions AS (SELECT *, count(*) AS copies FROM waste_raw WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions,
       list_filter([
           if(count(DISTINCT [image_id]) > 1, 'image_id', NULL),
           if(count(DISTINCT [date_collected]) > 1, 'date_collected', NULL),
           if(count(DISTINCT [retailer_type]) > 1, 'retailer_type', NULL),
           if(count(DISTINCT [retailer_detail]) > 1, 'retailer_detail', NULL),
           if(count(DISTINCT [food_type]) > 1, 'food_type', NULL),
           if(count(DISTINCT [food_detail]) > 1, 'food_detail', NULL),
           if(count(DISTINCT [label_type]) > 1, 'label_type', NULL),
           if(count(DISTINCT [label_language]) > 1, 'label_language', NULL),
           if(count(DISTINCT [label_date]) > 1, 'label_date', NULL),
           if(count(DISTINCT [approximate_dollar_value]) > 1, 'approximate_dollar_value', NULL),
           if(count(DISTINCT [collection_lat]) > 1, 'collection_lat', NULL),
           if(count(DISTINCT [collection_long]) > 1, 'collection_long', NULL),
           if(count(DISTINCT [label_explanation]) > 1, 'label_explanation', NULL)
       ], lambda name: name IS NOT NULL) AS differing_columns
FROM versions
GROUP BY id
HAVING sum(copies) > 1
