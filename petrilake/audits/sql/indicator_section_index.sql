WITH numbered AS (
    SELECT *, NOT contains(line_text, ',') AS is_title,
        count(*) FILTER (NOT contains(line_text, ','))
            OVER (PARTITION BY file_path ORDER BY line_no)
            AS section_no
    FROM (${classified_lines})
    WHERE family = 'indicators' AND outcome = 'kept'
)
SELECT file_path, section_no, any_value(line_text) FILTER (is_title) AS title,
    min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) FILTER (NOT is_title) AS entry_count, sum(floats[3]) AS percentage_total
FROM numbered
GROUP BY file_path, section_no
