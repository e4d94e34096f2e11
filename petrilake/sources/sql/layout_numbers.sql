-- The number columns of each family's layout: 1-based position, type, and the layout's width.
WITH stats AS (
    SELECT ['ctas_reported', 'ctas_ast_80', 'total_bcis', 'total_bcis_ast',
        'rate_min', 'rate_q1', 'rate_median', 'rate_q3', 'rate_max'] AS stats
), layouts (family, layout) AS (
    SELECT 'maps', ['area_name', 'bcis_per_million', 'total_isolates', 'isolates_per_million',
        'isolates_with_ast', 'ast_result']
    UNION ALL SELECT 'macro', ['report_year', 'specimen'] || stats FROM stats
    UNION ALL SELECT 'pathogen', ['report_year', 'specimen', 'pathogen_name'] || stats FROM stats
    UNION ALL SELECT 'antibiotic',
        ['report_year', 'specimen', 'pathogen_name', 'antibiotic_name'] || stats FROM stats
    UNION ALL SELECT 'indicators', ['status', 'cta_count', 'percentage']
    UNION ALL SELECT 'reporting',
        ['report_year', 'total_ctas', 'enrolled_ctas', 'reporting_any_bci', 'reporting_80_ast']
), fields AS (
    SELECT family, len(layout) AS width, unnest(layout) AS column_name,
        generate_subscripts(layout, 1) AS place
    FROM layouts
)
SELECT *, NOT regexp_matches(column_name, '^rate_|per_million|ast_result|percentage') AS is_int
FROM fields
WHERE NOT regexp_matches(column_name, '_name$|specimen|status')
