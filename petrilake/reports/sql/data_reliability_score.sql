WITH measured AS (
    SELECT known.area_name, ${coverage_measures}
    FROM (${known_areas}) AS known
    LEFT JOIN (${coverage_rows}) AS used ON known.area_name IS NOT DISTINCT FROM used.area_name
    GROUP BY ALL
)
SELECT area_name, (${readiness}) AS implementation_score, ast_completeness, testing_density,
    ${score} AS reliability_score
FROM measured
