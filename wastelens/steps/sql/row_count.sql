SELECT count(*) AS n_rows FROM waste_raw
