SELECT report_year, area_name,
    sum(total_isolates)::BIGINT AS isolates, sum(isolates_with_ast)::BIGINT AS tested,
    tested / nullif(isolates, 0) AS ast_completeness
FROM (${coverage_rows})
GROUP BY report_year, area_name
