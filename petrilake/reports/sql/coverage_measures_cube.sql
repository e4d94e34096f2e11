WITH cells AS (
    SELECT grouping(report_year) = 0 AS by_year, grouping(area_name) = 0 AS by_area,
        grouping(raw_infection_type) = 0 AS by_infection,
        report_year, area_name, raw_infection_type, count(*) AS row_count, ${coverage_measures}
    FROM (${coverage_rows})
    GROUP BY CUBE (report_year, area_name, raw_infection_type)
)
SELECT *, ${score} AS reliability_score FROM cells
