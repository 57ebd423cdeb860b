SELECT *, count(*) AS copies FROM waste_raw GROUP BY ALL
