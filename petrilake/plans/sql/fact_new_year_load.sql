SELECT report_year, count(*) AS row_count,
    count(*) FILTER (infection_id IS NULL OR pathogen_id IS NULL) AS unkeyed_rows,
    sum(list_sum([infection_id, pathogen_id, antibiotic_id]))::BIGINT AS id_total,
    avg(rate_median) AS resistance_avg
FROM (${keyed_resistance})
WHERE report_year BETWEEN 2019 AND 2024
GROUP BY report_year
