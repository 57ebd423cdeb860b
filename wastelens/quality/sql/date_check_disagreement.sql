SELECT id, date_collected, label_date, if(kept, 'untrimmed', 'trimmed') AS kept_by
FROM dated_items
WHERE kept <> coalesce(
    length(trim(date_collected, E' \t\r\n')) = 10 AND length(trim(label_date, E' \t\r\n')) = 10, false)
