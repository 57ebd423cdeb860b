-- The raw items without white space around their dates.
SELECT * REPLACE (trim(date_collected, E' \t\r\n') AS date_collected, trim(label_date, E' \t\r\n') AS label_date)
FROM waste_raw
