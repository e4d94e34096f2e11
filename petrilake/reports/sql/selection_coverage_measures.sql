WITH coverage AS (
    SELECT selection_id, count(report_year) AS coverage_rows, ${coverage_measures}
    FROM slicer_selections LEFT JOIN (${coverage_rows})
        ON (coalesce(len(report_years), 0) = 0 OR list_contains(report_years, report_year))
        AND (coalesce(len(areas), 0) = 0 OR list_contains(areas, area_name))
        AND (coalesce(len(specimens), 0) = 0 OR list_contains(specimens, raw_infection_type))
    GROUP BY selection_id
), capacity AS (
    SELECT selection_id, sum(reporting_any_bci) / nullif(sum(enrolled_ctas), 0) AS active_reporting
    FROM slicer_selections LEFT JOIN (${fact_system_capacity})
        ON coalesce(len(report_years), 0) = 0 OR list_contains(report_years, report_year)
    GROUP BY selection_id
)
SELECT *, ${gap} AS is_gap, ${score} AS reliability_score
FROM coverage JOIN capacity USING (selection_id)
