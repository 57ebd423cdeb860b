SELECT id, date_collected, label_date, collected_day AS date_collected_day, label_day AS label_date_day
FROM dated_items
