-- The coverage measures of every known area in every year.
SELECT grid.area_name, grid.report_year, count(used.report_year) AS row_count, ${coverage_measures}
FROM (SELECT area_name, unnest(range(2019, 2024))::INTEGER AS report_year
    FROM (${known_areas})) AS grid
LEFT JOIN (${coverage_rows}) AS used
    ON grid.area_name IS NOT DISTINCT FROM used.area_name AND grid.report_year = used.report_year
GROUP BY ALL
