-- The four funnel stages summed for every year of the window.
SELECT report_year, sum(COLUMNS('^(.*_ctas|reporting_.*)$'))::BIGINT AS '\0'
FROM (${reporting_years}) LEFT JOIN cta_reporting_status USING (report_year)
GROUP BY report_year
