SELECT id, CAST(length(date_collected) AS INTEGER) AS date_collected_length,
       CAST(length(label_date) AS INTEGER) AS label_date_length
FROM waste_raw
