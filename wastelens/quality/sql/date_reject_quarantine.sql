SELECT id, date_collected, label_date,
       CASE WHEN date_collected IS NULL THEN 'missing'
            WHEN length(date_collected) <> 10 THEN 'wrong_length'
            WHEN collected_day IS NULL THEN 'not_a_day'
            ELSE 'ok' END AS collected_status,
       CASE WHEN label_date IS NULL THEN 'missing'
            WHEN length(label_date) <> 10 THEN 'wrong_length'
            WHEN label_day IS NULL THEN 'not_a_day'
            ELSE 'ok' END AS label_status,
       if(kept, 'kept_with_null', 'removed') AS outcome
FROM dated_items
WHERE collected_day IS NULL OR label_day IS NULL
