SELECT id, CAST(date_collected AS VARCHAR) AS date_collected, CAST(label_date AS VARCHAR) AS label_date
FROM cleaned_items
