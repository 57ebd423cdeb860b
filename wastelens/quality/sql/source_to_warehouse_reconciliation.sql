WITH fates AS (
    SELECT file_id,
           CASE WHEN header_names IS NULL THEN 'refused'
                WHEN line_no = 1 OR line_text = '' THEN 'skipped'
                WHEN kept IS NULL THEN 'malformed'
                WHEN NOT kept THEN 'removed'
                ELSE 'loaded' END AS fate
    FROM source_lines
    LEFT JOIN sheet_headers USING (file_id)
    LEFT JOIN dated_sheets USING (file_id, line_no)
)
SELECT file_id, count(fate) AS line_count,
       count(*) FILTER (fate = 'refused') AS refused_lines,
       count(*) FILTER (fate = 'skipped') AS skipped_lines,
       count(*) FILTER (fate = 'malformed') AS malformed_lines,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows
FROM source_files LEFT JOIN fates USING (file_id)
GROUP BY file_id
