-- The isolates of each named area and infection type, in the years in which it reported any.
SELECT report_year, raw_infection_type, area_name, sum(total_isolates) AS volume
FROM (${coverage_rows})
WHERE area_name IS NOT NULL AND raw_infection_type IS NOT NULL AND total_isolates > 0
GROUP BY ALL
