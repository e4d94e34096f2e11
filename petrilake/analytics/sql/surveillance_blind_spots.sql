WITH listed AS (
    SELECT area_name, report_year,
        CASE
            WHEN sum(coalesce(total_isolates, 0)) <= 0 THEN 'silent'
            WHEN sum(coalesce(isolates_with_ast, 0)) * 5 >= sum(total_isolates) * 4 THEN 'good'
            ELSE 'weak'
        END AS state
    FROM (${coverage_rows})
    WHERE area_name IS NOT NULL
    GROUP BY area_name, report_year
)
SELECT area_name, max(report_year) AS latest_year, arg_max(state, report_year) AS latest_state,
    (count(*) FILTER (state = 'silent'))::INTEGER AS silent_years,
    (count(*) FILTER (state = 'weak'))::INTEGER AS weak_years,
    (count(*) FILTER (state = 'good'))::INTEGER AS good_years,
    max(report_year) FILTER (state = 'good') AS last_good_year
FROM listed
GROUP BY area_name
HAVING latest_state <> 'good'
