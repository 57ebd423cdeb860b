SELECT count(*) AS input_rows,
       count(*) FILTER (length(date_collected) IS DISTINCT FROM 10) AS removed_by_date_collected,
       count(*) FILTER (length(date_collected) = 10 AND NOT kept) AS removed_by_label_date,
       count(*) FILTER (NOT kept) AS removed_rows,
       count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (kept AND (collected_day IS NULL OR label_day IS NULL)) AS kept_with_null_date
FROM dated_items
