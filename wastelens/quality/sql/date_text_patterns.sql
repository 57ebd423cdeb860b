SELECT column_name,
       regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS pattern,
       count(*) AS row_count, count(day) AS valid_rows, min(text) AS example
FROM (SELECT 'date_collected' AS column_name, date_collected AS text, collected_day AS day FROM dated_items
      UNION ALL
      SELECT 'label_date', label_date, label_day FROM dated_items)
GROUP BY ALL
