SELECT food_detail, count(*) AS row_count FROM explored_items WHERE food_detail IS NOT NULL GROUP BY ALL
