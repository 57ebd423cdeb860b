-- The rows of {source} with the outcome of the date check and the days that their texts name.
SELECT *,
       coalesce(length(date_collected) = 10 AND length(label_date) = 10, false) AS kept,
       CASE WHEN regexp_full_match(date_collected, '\d{4}-\d\d-\d\d') AND date_collected >= '0001'
            THEN try_cast(date_collected AS DATE) END AS collected_day,
       CASE WHEN regexp_full_match(label_date, '\d{4}-\d\d-\d\d') AND label_date >= '0001'
            THEN try_cast(label_date AS DATE) END AS label_day
FROM {source}
