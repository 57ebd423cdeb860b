SELECT DISTINCT label_date FROM waste_raw
