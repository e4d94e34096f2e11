WITH used AS (${resistance_rows}),
grid AS (
    SELECT pathogen_name, unnest(range(2019, 2024))::INTEGER AS report_year
    FROM (SELECT DISTINCT pathogen_name FROM used)
), means AS (
    SELECT grid.pathogen_name, grid.report_year, avg(rate_median) AS resistance_avg
    FROM grid LEFT JOIN used
        ON grid.pathogen_name IS NOT DISTINCT FROM used.pathogen_name
        AND grid.report_year = used.report_year
    GROUP BY ALL
), shifted AS (
    SELECT *, lag(resistance_avg)
        OVER (PARTITION BY pathogen_name ORDER BY report_year) AS previous_avg
    FROM means
)
SELECT *, ${change} AS yoy_change FROM shifted
