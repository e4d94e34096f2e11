WITH measured AS (
    SELECT area_name, report_year, count(*) AS row_count, ${coverage_measures}
    FROM (${coverage_rows}) WHERE area_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM measured WHERE ${gap}
