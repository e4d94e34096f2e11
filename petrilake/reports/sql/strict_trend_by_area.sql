WITH scored AS (
    SELECT area_name, report_year, ${score} AS reliability_score FROM (${area_years})
), rates AS (
    SELECT report_year, avg(rate_median) AS resistance_avg FROM (${resistance_rows}) GROUP BY ALL
)
SELECT scored.*, if(reliability_score < 40, NULL, resistance_avg) AS strict_trend
FROM scored LEFT JOIN rates USING (report_year)
