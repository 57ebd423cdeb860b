SELECT * EXCLUDE (kept, collected_day, label_day) REPLACE (collected_day AS date_collected, label_day AS label_date)
FROM dated_items
WHERE kept
