WITH updated AS (${updated_landing})
FROM (
    WITH landing_lines AS (FROM updated), ${silver_layer},
    chosen_years AS (SELECT range::INTEGER AS report_year FROM range(2019, 2025))
    SELECT 'silver' AS layer, * EXCLUDE (text_chars) FROM (${bronze_to_silver_load})
    UNION ALL
    SELECT 'gold', * FROM (${gold_totals})
)
