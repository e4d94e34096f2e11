SELECT ints[1] AS report_year,
    CASE cells[2]
        WHEN 'URINE' THEN 'Urinary tract'
        WHEN 'UROGENITAL' THEN 'Gonorrhoea'
        WHEN 'STOOL' THEN 'Gastrointestinal'
        WHEN 'BLOOD' THEN 'Bloodstream'
        ELSE cells[2]
    END AS infection_type,
    cells[2] AS specimen,
    ints[3] AS ctas_reported, ints[4] AS ctas_ast_80,
    ints[5] AS total_bcis, ints[6] AS total_bcis_ast,
    floats[7] AS rate_min, floats[8] AS rate_q1, floats[9] AS rate_median,
    floats[10] AS rate_q3, floats[11] AS rate_max
FROM (${classified_lines})
WHERE family = 'macro' AND outcome = 'kept'
