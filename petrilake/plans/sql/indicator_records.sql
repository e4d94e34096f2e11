-- The entries of the stacked indicator reports, each under its section's title.
WITH titled AS (
    SELECT *,
        coalesce(
            last_value(if(contains(line_text, ','), NULL, line_text) IGNORE NULLS) OVER so_far,
            first_value(line_text) OVER so_far
        ) AS indicator_name
    FROM (${classified_lines})
    WHERE family = 'indicators' AND outcome = 'kept'
    WINDOW so_far AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, indicator_name, replace(cells[1], '"', '') AS status,
    ints[2] AS cta_count, floats[3] AS percentage
FROM titled
WHERE contains(line_text, ',')
