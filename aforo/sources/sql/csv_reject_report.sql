-- The malformed lines.
SELECT feed, file_name, line_no, reason, field_no, line_text
FROM csv_lines
WHERE reason IS NOT NULL
