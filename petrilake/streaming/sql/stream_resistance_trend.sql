SELECT report_year, infection_id, antibiotic_name, count(*) AS row_count,
    avg(rate_median) AS resistance_avg, min(rate_min) AS lowest_rate, max(rate_max) AS highest_rate
FROM (${resistance_rows}) LEFT JOIN (${dim_infection}) ON specimen = raw_infection_type
GROUP BY ALL
