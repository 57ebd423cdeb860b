SELECT id, 'food_type' AS column_name, food_type AS value FROM explored_items WHERE food_type IS NOT NULL
