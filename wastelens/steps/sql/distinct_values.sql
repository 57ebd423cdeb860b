SELECT DISTINCT date_collected FROM waste_raw
