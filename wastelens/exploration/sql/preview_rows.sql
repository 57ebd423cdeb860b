SELECT * FROM waste_raw ORDER BY ALL NULLS LAST LIMIT 5
