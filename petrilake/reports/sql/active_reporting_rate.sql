SELECT period, sum(reporting_any_bci)::BIGINT AS reporting, sum(enrolled_ctas)::BIGINT AS enrolled,
    reporting / nullif(enrolled, 0) AS active_reporting
FROM (${periods}) LEFT JOIN cta_reporting_status ON report_year BETWEEN first_year AND last_year
GROUP BY period
