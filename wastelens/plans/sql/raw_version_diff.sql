WITH ids AS (
    SELECT id FROM (SELECT * FROM waste_raw EXCEPT ALL SELECT * FROM merged_items)
    UNION
    SELECT id FROM (SELECT * FROM merged_items EXCEPT ALL SELECT * FROM waste_raw)
), counted AS (
    SELECT id,
           (SELECT count(*) FROM waste_raw o WHERE o.id = ids.id) AS old_rows,
           (SELECT count(*) FROM merged_items n WHERE n.id = ids.id) AS new_rows
    FROM ids
    WHERE id IS NOT NULL
), differences AS (
    SELECT id, list_filter([
        if(bool_or(o.image_id IS DISTINCT FROM n.image_id), 'image_id', NULL),
        if(bool_or(o.date_collected IS DISTINCT FROM n.date_collected), 'date_collected', NULL),
        if(bool_or(o.retailer_type IS DISTINCT FROM n.retailer_type), 'retailer_type', NULL),
        if(bool_or(o.retailer_detail IS DISTINCT FROM n.retailer_detail), 'retailer_detail', NULL),
        if(bool_or(o.food_type IS DISTINCT FROM n.food_type), 'food_type', NULL),
        if(bool_or(o.food_detail IS DISTINCT FROM n.food_detail), 'food_detail', NULL),
        if(bool_or(o.label_type IS DISTINCT FROM n.label_type), 'label_type', NULL),
        if(bool_or(o.label_language IS DISTINCT FROM n.label_language), 'label_language', NULL),
        if(bool_or(o.label_date IS DISTINCT FROM n.label_date), 'label_date', NULL),
        if(bool_or(o.approximate_dollar_value IS DISTINCT FROM n.approximate_dollar_value),
           'approximate_dollar_value', NULL),
        if(bool_or(o.collection_lat IS DISTINCT FROM n.collection_lat), 'collection_lat', NULL),
        if(bool_or(o.collection_long IS DISTINCT FROM n.collection_long), 'collection_long', NULL),
        if(bool_or(o.label_explanation IS DISTINCT FROM n.label_explanation), 'label_explanation', NULL)
    ], lambda name: name IS NOT NULL) AS names
    FROM waste_raw o JOIN merged_items n USING (id)
    WHERE id IN (SELECT id FROM counted)
    GROUP BY id
)
SELECT id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       old_rows, new_rows, coalesce(names, []) AS changed_columns
FROM counted LEFT JOIN differences USING (id)
