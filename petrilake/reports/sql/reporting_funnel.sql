WITH stages AS (
    SELECT report_year, total_ctas, unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['total_ctas', 'enrolled_ctas', 'reporting_any_bci', 'reporting_80_ast']) AS stage,
        unnest([total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast]) AS areas
    FROM (${funnel_sums})
)
SELECT report_year, stage_no, stage, areas, areas / nullif(total_ctas, 0) AS share_of_total,
    areas / nullif(lag(areas) OVER (PARTITION BY report_year ORDER BY stage_no), 0)
        AS share_of_previous
FROM stages
