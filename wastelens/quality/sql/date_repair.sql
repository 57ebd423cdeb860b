WITH repaired AS (
    SELECT id, date_collected AS collected_text, label_date AS label_text,
           [CAST(CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?') THEN try_strptime(t, '%Y-%m-%d')
                WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d')
                WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
                WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d') THEN try_strptime(t[:10], '%Y-%m-%d')
            END AS DATE)
            FOR t IN [trim(date_collected, E' \t\r\n'), trim(label_date, E' \t\r\n')]] AS days
    FROM dated_items
    WHERE collected_day IS NULL OR label_day IS NULL
)
SELECT id, collected_text, label_text, days[1] AS date_collected, days[2] AS label_date,
       CAST(days[2] - days[1] AS INTEGER) AS no_days_untill_expire
FROM repaired
WHERE year(days[1]) >= 1 AND year(days[2]) >= 1
