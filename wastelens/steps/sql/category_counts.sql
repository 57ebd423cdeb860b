SELECT retailer_type, count(id) AS id_count FROM explored_items WHERE retailer_type IS NOT NULL GROUP BY ALL
