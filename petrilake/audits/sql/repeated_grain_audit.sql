SELECT report_year, specimen, pathogen_name, antibiotic_name, count(*) AS row_count,
    count(DISTINCT row(ctas_reported, ctas_ast_80, total_bcis, total_bcis_ast,
        rate_min, rate_q1, rate_median, rate_q3, rate_max)) AS versions,
    min(rate_median) AS least_median, max(rate_median) AS greatest_median
FROM (${finite_resistance})
GROUP BY ALL
HAVING count(*) > 1
