-- The raw items after the analyst's cleaning.
SELECT * EXCLUDE (kept, collected_day, label_day)
         REPLACE (CAST(collected_day AS TIMESTAMP) AS date_collected, CAST(label_day AS TIMESTAMP) AS label_date)
FROM dated_stripped
WHERE collected_day IS NOT NULL AND label_day IS NOT NULL
