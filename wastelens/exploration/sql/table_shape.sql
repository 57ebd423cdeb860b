SELECT 'raw' AS stage, count(*) AS n_rows, 14 AS n_cols FROM waste_raw
UNION ALL SELECT 'length_checked', count(*), 14 FROM dated_stripped WHERE kept
UNION ALL SELECT 'explored', count(*), 14 FROM explored_items
UNION ALL SELECT 'processed', count(*), 12 FROM cleaned_items
