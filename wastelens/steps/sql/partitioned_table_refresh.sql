SELECT date_collected, count(*) AS items FROM cleaned_items GROUP BY date_collected
