WITH aged AS (
    SELECT file_id,
           CAST((epoch_us((SELECT max(received_at) FROM source_files)) - epoch_us(received_at)) // 86400000000
                AS INTEGER) AS age_days,
           (SELECT count(*) FROM landed_items l WHERE l.file_id = f.file_id) AS rows_before
    FROM source_files f
    WHERE ends_with(file_name, '.csv')
)
SELECT file_id, age_days, age_days >= 30 AS expired, rows_before, if(age_days >= 30, 0, rows_before) AS rows_after
FROM aged
