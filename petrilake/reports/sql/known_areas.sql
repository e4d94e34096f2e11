-- Every named area of any year, and null if a row of the window has no area.
SELECT DISTINCT area_name FROM coverage_maps
WHERE area_name IS NOT NULL OR report_year BETWEEN 2019 AND 2023
