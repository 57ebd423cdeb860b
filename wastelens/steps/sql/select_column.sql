SELECT label_date FROM waste_raw
