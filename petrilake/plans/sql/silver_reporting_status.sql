SELECT ints[1] AS report_year, ints[2] AS total_ctas, ints[3] AS enrolled_ctas,
    ints[4] AS reporting_any_bci, ints[5] AS reporting_80_ast
FROM (${classified_lines})
WHERE family = 'reporting' AND outcome = 'kept'
