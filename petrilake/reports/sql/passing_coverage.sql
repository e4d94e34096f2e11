-- Each selection with the coverage rows that pass it.
SELECT selection_id, coverage.*
FROM slicer_selections JOIN (${coverage_rows}) AS coverage
    ON (coalesce(len(report_years), 0) = 0 OR list_contains(report_years, report_year))
    AND (coalesce(len(areas), 0) = 0 OR list_contains(areas, area_name))
    AND (coalesce(len(specimens), 0) = 0 OR list_contains(specimens, raw_infection_type))
