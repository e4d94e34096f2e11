-- The landed lines after each path's latest delivery has replaced or added that file.
SELECT file_path, line_no, line_text FROM landing_lines
WHERE file_path NOT IN (SELECT file_path FROM export_drops)
UNION ALL
SELECT file_path, line_no, line_text FROM (${latest_drop_lines})
