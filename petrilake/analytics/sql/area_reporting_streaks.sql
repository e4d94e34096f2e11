WITH runs AS (
    SELECT *,
        report_year
            - row_number()
                OVER (PARTITION BY area_name, raw_infection_type ORDER BY report_year) AS run
    FROM (${reported_volumes})
)
SELECT area_name, raw_infection_type, min(report_year) AS first_year, max(report_year) AS last_year,
    last_year - first_year + 1 AS run_years, sum(volume)::BIGINT AS isolates,
    last_year = 2023 AS is_current
FROM runs
GROUP BY area_name, raw_infection_type, run
