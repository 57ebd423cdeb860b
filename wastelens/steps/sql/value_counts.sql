SELECT label_language, count(*) AS row_count FROM explored_items WHERE label_language IS NOT NULL GROUP BY ALL
