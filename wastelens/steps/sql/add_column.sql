SELECT * EXCLUDE (kept, collected_day, label_day) REPLACE (collected_day AS date_collected, label_day AS label_date),
       CAST(label_day - collected_day AS INTEGER) AS no_days_untill_expire
FROM dated_items
WHERE kept
