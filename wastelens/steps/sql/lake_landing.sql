SELECT * FROM waste_raw
