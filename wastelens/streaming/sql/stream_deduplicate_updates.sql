SELECT DISTINCT * FROM waste_updates
