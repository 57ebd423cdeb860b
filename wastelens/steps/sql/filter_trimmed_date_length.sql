SELECT * FROM waste_raw
WHERE length(trim(date_collected, E' \t\r\n')) = 10 AND length(trim(label_date, E' \t\r\n')) = 10
