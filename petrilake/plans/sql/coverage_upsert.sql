WITH winners AS (
    SELECT report_year, raw_infection_type, area_name,
        bcis_per_million, total_isolates, isolates_per_million, isolates_with_ast, ast_result
    FROM (${delivered_coverage})
    WHERE report_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_year, raw_infection_type, area_name
        ORDER BY landed_at DESC, drop_id DESC, line_no DESC
    ) = 1
), stored AS (${finite_coverage})
SELECT *, 'updated' AS merge_action
FROM winners SEMI JOIN stored USING (report_year, raw_infection_type, area_name)
UNION ALL
SELECT *, 'inserted' FROM winners
ANTI JOIN stored USING (report_year, raw_infection_type, area_name)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN winners USING (report_year, raw_infection_type, area_name)
