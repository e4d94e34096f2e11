WITH mapped AS (
    SELECT selection_id, area_name, ${coverage_measures}
    FROM (
        FROM (${passing_coverage})
        UNION ALL BY NAME
        SELECT selection_id, area_name FROM slicer_selections JOIN (${dim_geography})
            ON coalesce(len(areas), 0) = 0 OR list_contains(areas, area_name)
    )
    GROUP BY ALL
), counted AS (
    SELECT selection_id, [sum(total_ctas), sum(enrolled_ctas), sum(reporting_any_bci),
        sum(reporting_80_ast)]::BIGINT[] AS sums
    FROM slicer_selections LEFT JOIN (${fact_system_capacity})
        ON coalesce(len(report_years), 0) = 0 OR list_contains(report_years, report_year)
    GROUP BY selection_id
), visuals AS (
    SELECT 'map' AS visual, *, if(${gap}, '#D32F2F', '#E0E0E0') AS gap_colour FROM mapped
    UNION ALL BY NAME
    SELECT 'funnel' AS visual, selection_id, unnest(sums) AS area_count, sums[1] AS everyone,
        unnest(['total_ctas', 'enrolled_ctas', 'reporting_any_bci', 'reporting_80_ast']) AS stage
    FROM counted
)
SELECT selection_id, visual, area_name, stage, testing_density, ast_completeness, gap_colour,
    area_count, area_count / nullif(everyone, 0) AS share_of_total
FROM visuals
