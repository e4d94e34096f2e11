WITH weighed AS (
    SELECT *,
        sum(total_bcis_ast) OVER (PARTITION BY report_year, antibiotic_name ORDER BY rate_median)
            AS at_or_below,
        sum(total_bcis_ast) OVER (PARTITION BY report_year, antibiotic_name) AS whole
    FROM (${resistance_rows})
    WHERE rate_median IS NOT NULL AND total_bcis_ast > 0
)
SELECT report_year, antibiotic_name, sum(total_bcis_ast)::BIGINT AS tested,
    avg(rate_median) AS raw_avg,
    sum(rate_median::DOUBLE * total_bcis_ast) / sum(total_bcis_ast) AS weighted_avg,
    min(rate_median) FILTER (at_or_below * 2 >= whole) AS weighted_median
FROM weighed
GROUP BY ALL
