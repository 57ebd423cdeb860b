SELECT file_id, file_name, ends_with(file_name, '.csv') AS accepted,
       CASE WHEN accepted THEN 'raw/' || regexp_replace(file_name, '\.csv$', '.parquet') END AS lake_name
FROM source_files
