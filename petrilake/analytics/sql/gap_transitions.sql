WITH states AS (
    SELECT area_name, report_year,
        CASE WHEN row_count = 0 THEN 'absent' WHEN ${gap} THEN 'gap' ELSE 'covered' END AS state
    FROM (${area_years})
    WHERE area_name IS NOT NULL
), moves AS (
    SELECT later.report_year, earlier.state AS from_state, later.state AS to_state,
        count(*) AS areas
    FROM states AS earlier JOIN states AS later
        ON earlier.area_name = later.area_name AND earlier.report_year = later.report_year - 1
    GROUP BY ALL
)
SELECT *, areas / sum(areas) OVER (PARTITION BY report_year, from_state) AS from_share FROM moves
