WITH kept AS (
    SELECT * FROM (${classified_lines})
    WHERE file_name = 'Capacity by year_All.csv' AND outcome NOT IN ('blank', 'preamble')
), headers AS (
    SELECT file_path, arg_min(cells, line_no) AS header FROM kept
    WHERE cells[1] = 'Area' GROUP BY ALL
), headings AS (
    SELECT file_path, unnest(header) AS heading, generate_subscripts(header, 1) AS place
    FROM headers
)
SELECT file_path, line_no, place::INTEGER AS cell_no, cells[1] AS area_name,
    TRY_CAST(heading AS INTEGER) AS report_year, ints[place] AS laboratories
FROM kept JOIN headings USING (file_path)
WHERE cells[1] <> 'Area' AND regexp_full_match(heading, '[0-9]{4}')
