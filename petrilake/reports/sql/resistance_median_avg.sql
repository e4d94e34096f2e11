SELECT (3 - bit_count(grouping(specimen, pathogen_name, antibiotic_name)))::INTEGER AS depth,
    specimen, pathogen_name, antibiotic_name,
    count(rate_median) AS value_count, avg(rate_median) AS resistance_avg
FROM (${resistance_rows})
GROUP BY ROLLUP (specimen, pathogen_name, antibiotic_name)
