WITH tables (family, table_name, texts) AS (
    VALUES ('maps', 'coverage_maps', ['infection_type', 'raw_infection_type', 'area_name']),
        ('macro', 'macro_coverage', ['infection_type', 'specimen']),
        ('antibiotic', 'pathogen_antibiotic_coverage',
            ['specimen', 'pathogen_name', 'antibiotic_name']),
        ('pathogen', 'pathogen_infection_coverage', ['specimen', 'pathogen_name']),
        ('indicators', 'system_indicators', ['indicator_name', 'status']),
        ('reporting', 'cta_reporting_status', [])
), fields (family, column_name, kind, place) AS (
    SELECT family, column_name, if(is_int, 'int', 'float'), place FROM (${layout_numbers})
    UNION ALL SELECT 'maps', 'report_year', 'int', 1
    UNION ALL SELECT family, unnest(texts), 'text', generate_subscripts(texts, 1) FROM tables
), labelled AS (
    SELECT *,
        CASE if(family = 'maps', name_specimen, cells[2])
            WHEN 'URINE' THEN 'Urinary tract'
            WHEN 'UROGENITAL' THEN 'Gonorrhoea'
            WHEN 'STOOL' THEN 'Gastrointestinal'
            WHEN 'BLOOD' THEN 'Bloodstream'
            ELSE if(family = 'maps', 'Unknown', cells[2])
        END AS label
    FROM (${headed_cells}) WHERE well_formed
), records (family, ints, floats, strings) AS (
    SELECT family, if(family = 'maps', [name_year] || ints[2:], ints), floats,
        CASE family
            WHEN 'maps' THEN [label, name_specimen,
                replace(cells[1], 'C<U+00F4>te d<U+2019>Ivoire', 'Côte dIvoire')]
            WHEN 'macro' THEN [label, cells[2]]
            ELSE cells[2:]
        END
    FROM labelled
    UNION ALL
    SELECT 'indicators', [NULL, cta_count], [NULL, NULL, percentage], [indicator_name, status]
    FROM (${indicator_records})
), cells AS (
    SELECT table_name, column_name, ints IS NOT NULL AS is_row,
        if(kind = 'int', ints[place], NULL) AS whole,
        if(kind = 'float', floats[place], NULL) AS fractional,
        if(kind = 'text', strings[place], NULL) AS written
    FROM tables JOIN fields USING (family) LEFT JOIN records USING (family)
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
    row_count - count(whole) - count(fractional) - count(written) AS null_cells,
    coalesce(sum(whole), 0)::BIGINT AS int_total, coalesce(sum(fractional), 0) AS float_total,
    coalesce(sum(length(written)), 0)::BIGINT AS text_chars
FROM cells GROUP BY table_name, column_name
