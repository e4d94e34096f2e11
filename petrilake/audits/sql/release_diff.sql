WITH old_and_new AS (
    SELECT file_path, line_no, line_text, false AS is_new FROM landing_lines
    WHERE file_path IN (SELECT file_path FROM export_drops)
    UNION ALL
    SELECT file_path, line_no, line_text, true FROM (${latest_drop_lines})
), parsed AS (
    WITH landing_lines AS (FROM old_and_new)
    SELECT file_path, area_name, is_new, total_isolates,
        row(bcis_per_million, total_isolates, isolates_per_million, isolates_with_ast, ast_result)
            AS figures
    FROM (${coverage_records})
), areas AS (
    SELECT file_path, area_name,
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        (sum(total_isolates) FILTER (NOT is_new))::BIGINT AS old_isolates,
        (sum(total_isolates) FILTER (is_new))::BIGINT AS new_isolates
    FROM parsed
    GROUP BY file_path, area_name
    HAVING list(figures ORDER BY figures) FILTER (NOT is_new)
        IS DISTINCT FROM list(figures ORDER BY figures) FILTER (is_new)
)
SELECT file_path, area_name,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'revised' END
        AS change_kind,
    old_rows, new_rows, old_isolates, new_isolates
FROM areas
