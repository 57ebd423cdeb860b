-- The header names of every sheet.
SELECT file_id, received_at, fields AS header_names FROM sheet_lines WHERE line_no = 1
