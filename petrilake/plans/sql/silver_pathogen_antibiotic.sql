SELECT ints[1] AS report_year, cells[2] AS specimen,
    cells[3] AS pathogen_name, cells[4] AS antibiotic_name,
    ints[5] AS ctas_reported, ints[6] AS ctas_ast_80,
    ints[7] AS total_bcis, ints[8] AS total_bcis_ast,
    floats[9] AS rate_min, floats[10] AS rate_q1, floats[11] AS rate_median,
    floats[12] AS rate_q3, floats[13] AS rate_max
FROM (${classified_lines})
WHERE family = 'antibiotic' AND outcome = 'kept'
