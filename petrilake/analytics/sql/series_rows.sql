-- The rows of the window with a finite rate and a named specimen, pathogen and antibiotic.
SELECT specimen, pathogen_name, antibiotic_name, report_year, rate_median
FROM (${resistance_rows})
WHERE rate_median IS NOT NULL AND specimen <> '' AND pathogen_name <> ''
