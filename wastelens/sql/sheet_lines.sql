-- Every line of a file named *.csv, with its unquoted fields.
SELECT file_id, received_at, line_no, line_text,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM source_files JOIN source_lines USING (file_id)
WHERE ends_with(file_name, '.csv')
