-- The data lines of the coverage exports with their typed columns.
SELECT *,
    name_year AS report_year,
    CASE name_specimen
        WHEN 'URINE' THEN 'Urinary tract'
        WHEN 'UROGENITAL' THEN 'Gonorrhoea'
        WHEN 'STOOL' THEN 'Gastrointestinal'
        WHEN 'BLOOD' THEN 'Bloodstream'
        ELSE 'Unknown'
    END AS infection_type,
    name_specimen AS raw_infection_type,
    replace(cells[1], 'C<U+00F4>te d<U+2019>Ivoire', 'Côte dIvoire') AS area_name,
    floats[2] AS bcis_per_million, ints[3] AS total_isolates, floats[4] AS isolates_per_million,
    ints[5] AS isolates_with_ast, floats[6] AS ast_result
FROM (${classified_lines})
WHERE family = 'maps' AND outcome = 'kept'
