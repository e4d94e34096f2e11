WITH rates AS (
    SELECT report_year,
        enrolled_ctas / nullif(total_ctas, 0) AS enrolment_rate,
        reporting_any_bci / nullif(enrolled_ctas, 0) AS active_rate,
        reporting_80_ast / nullif(reporting_any_bci, 0) AS quality_rate
    FROM (${funnel_sums})
)
SELECT *,
    enrolment_rate - lag(enrolment_rate) OVER by_year AS enrolment_change,
    active_rate - lag(active_rate) OVER by_year AS active_change,
    quality_rate - lag(quality_rate) OVER by_year AS quality_change
FROM rates
WINDOW by_year AS (ORDER BY report_year)
