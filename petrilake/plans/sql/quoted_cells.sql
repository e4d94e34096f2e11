-- The data lines of the coverage exports, split as proper CSV and with each cell read as a number.
WITH judged AS (
    SELECT file_path, line_no, line_text || ',' AS closed,
        regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)+') AS well_formed
    FROM (${classified_lines})
    WHERE family = 'maps' AND outcome = 'kept'
), split AS (
    SELECT file_path, line_no, well_formed,
        CASE WHEN well_formed THEN [
            if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)
            FOR c IN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS cells
    FROM judged
), trimmed AS (
    SELECT *, [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR c IN cells] AS bare
    FROM split
)
SELECT *, ${cell_numbers} FROM trimmed
