-- The lines of the five tabular families but their headers, with the cells in layout order.
WITH stats AS (
    SELECT ['ctasreportedbcis', 'ctasreportedbcisast80', 'totalbcis', 'totalbcisast',
        'min', 'q1', 'median', 'q3', 'max'] AS stats
), layouts (family, headings) AS (
    SELECT 'maps', ['countryterritoryarea', 'bcispermillion', 'totalspecimenisolates',
        'isolspermillion', 'totalspecimenisolateswithast', 'astresult']
    UNION ALL SELECT 'macro', ['year', 'specimen'] || stats FROM stats
    UNION ALL SELECT 'pathogen', ['year', 'specimen', 'pathogenname'] || stats FROM stats
    UNION ALL SELECT 'antibiotic', ['year', 'specimen', 'pathogenname', 'antibioticname'] || stats
    FROM stats
    UNION ALL SELECT 'reporting',
        ['year', 'totalctas', 'enrolledctas', 'reportinganybci', 'reporting80ast']
), judged AS (
    SELECT file_path, line_no, family, headings, name_year, name_specimen,
        line_text || ',' AS closed,
        regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)+') AS well_formed
    FROM (${classified_lines}) JOIN layouts USING (family)
    WHERE outcome IN ('header', 'kept')
), split AS (
    SELECT *,
        CASE WHEN well_formed THEN [
            if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)
            FOR c IN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS given
    FROM judged
), normalised AS (
    SELECT *, [lower(regexp_replace(c, '[^A-Za-z0-9]', '', 'g')) FOR c IN given] AS plain FROM split
), headers AS (
    SELECT file_path, arg_min(plain, line_no) AS header
    FROM normalised WHERE list_contains(plain, headings[1]) GROUP BY file_path
), placed AS (
    SELECT file_path, line_no, family, name_year, name_specimen, well_formed,
        header IS NOT NULL AS has_header,
        if(has_header, [given[list_position(header, h)] FOR h IN headings], given) AS cells
    FROM normalised LEFT JOIN headers USING (file_path)
    WHERE list_contains(plain, headings[1]) IS NOT TRUE
), trimmed AS (
    SELECT *, [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR c IN cells] AS bare
    FROM placed
)
SELECT *, ${cell_numbers} FROM trimmed
