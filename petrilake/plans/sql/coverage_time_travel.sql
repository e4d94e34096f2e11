WITH moments AS (
    SELECT DISTINCT file_path, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS drop_id
    FROM landing_lines
    UNION ALL
    SELECT file_path, landed_at, max(drop_id) FROM export_drops GROUP BY ALL
), states AS (
    SELECT *, row_number() OVER in_time AS state_no, lead(landed_at) OVER in_time AS replaced_at
    FROM moments WINDOW in_time AS (PARTITION BY file_path ORDER BY landed_at NULLS FIRST)
), parsed AS (
    SELECT file_path, drop_id, count(*) AS copies,
        struct_pack(report_year, infection_type, raw_infection_type, area_name, bcis_per_million,
            total_isolates, isolates_per_million, isolates_with_ast, ast_result) AS record
    FROM (FROM (${coverage_records}) UNION ALL BY NAME FROM (${delivered_coverage}))
    GROUP BY ALL
), held AS (
    SELECT states.*, record, copies,
        state_no - row_number() OVER (
            PARTITION BY states.file_path, record, copies ORDER BY state_no
        ) AS run
    FROM states JOIN parsed ON states.file_path = parsed.file_path
        AND states.drop_id IS NOT DISTINCT FROM parsed.drop_id
), runs AS (
    SELECT file_path, record, copies, first(landed_at ORDER BY state_no) AS valid_from,
        last(replaced_at ORDER BY state_no) AS valid_to
    FROM held GROUP BY file_path, record, copies, run
)
SELECT file_path, record.*, copies, valid_from, valid_to FROM runs
