-- The duplicate file audit without its fingerprint: files are compared by their whole content.
SELECT file_path, len(content) AS line_count,
    count(*) OVER same_content AS copies, min(file_path) OVER same_content AS first_copy
FROM (SELECT file_path, list(line_text ORDER BY line_no) AS content FROM landing_lines GROUP BY ALL)
WINDOW same_content AS (PARTITION BY content)
