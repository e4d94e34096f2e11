WITH means AS (
    SELECT report_year, pathogen_name, antibiotic_name, avg(rate_median) AS rate
    FROM (${resistance_rows}) GROUP BY ALL
), rises AS (
    SELECT later.report_year, pathogen_name, antibiotic_name,
        earlier.rate AS previous_avg, later.rate AS resistance_avg,
            later.rate - earlier.rate AS rise
    FROM means AS earlier JOIN means AS later USING (pathogen_name, antibiotic_name)
    WHERE earlier.report_year = later.report_year - 1
)
SELECT report_year,
    row_number() OVER (
        PARTITION BY report_year ORDER BY round(rise, 4) DESC, pathogen_name, antibiotic_name
    )::INTEGER AS threat_rank,
    pathogen_name, antibiotic_name, previous_avg, resistance_avg, rise
FROM rises
WHERE round(rise, 4) > 0
QUALIFY threat_rank <= 20
