WITH selections AS (
    SELECT *, [
        y::INTEGER FOR y IN range(2019, 2024)
        IF coalesce(len(report_years), 0) = 0 OR list_contains(report_years, y)
    ] AS chosen_years
    FROM slicer_selections
), rates AS (
    SELECT * FROM (${resistance_rows}) LEFT JOIN (${dim_infection}) ON specimen = raw_infection_type
), means AS (
    SELECT selection_id,
        avg(rate_median) FILTER (list_contains(chosen_years, report_year)) AS resistance_avg,
        list_max(chosen_years) AS last_year,
        avg(rate_median) FILTER (report_year = list_max(chosen_years) - 1) AS previous_avg
    FROM selections LEFT JOIN rates
        ON (coalesce(len(specimens), 0) = 0 OR list_contains(specimens, raw_infection_type))
        AND (coalesce(len(pathogens), 0) = 0 OR list_contains(pathogens, pathogen_name))
        AND (coalesce(len(antibiotics), 0) = 0 OR list_contains(antibiotics, antibiotic_name))
    GROUP BY selection_id, chosen_years
)
SELECT *, ${change} AS yoy_change FROM means
