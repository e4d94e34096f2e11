-- A star schema built from the silver tables passes every check.
WITH dimensions (table_name, row_count) AS (
    SELECT 'dim_geography', count(*) FROM (${dim_geography})
    UNION ALL SELECT 'dim_infection', count(*) FROM (${dim_infection})
    UNION ALL SELECT 'dim_pathogen', count(*) FROM (${dim_pathogen})
    UNION ALL SELECT 'dim_antibiotic', count(*) FROM (${dim_antibiotic})
), yearly_facts (table_name, keys, row_count) AS (
    SELECT 'fact_country_coverage', ['geography_id', 'infection_id'], count(*)
    FROM (${fact_country_coverage})
    UNION ALL SELECT 'fact_global_pathogen', ['infection_id', 'pathogen_id'], count(*)
    FROM (${fact_global_pathogen})
    UNION ALL SELECT 'fact_global_amr', ['infection_id', 'pathogen_id', 'antibiotic_id'], count(*)
    FROM (${fact_global_amr})
    UNION ALL SELECT 'fact_system_capacity', [], count(*) FROM (${fact_system_capacity})
), checked (table_name, checks, row_count) AS (
    SELECT 'dim_year', ['members_match'], count(*) FROM (${reporting_years})
    UNION ALL
    SELECT table_name, ['keys_dense', 'names_unique', 'members_match'], row_count FROM dimensions
    UNION ALL
    SELECT table_name, ['rows_complete', 'years_in_window']
        || flatten([[k || '_known', k || '_matches'] FOR k IN keys]), row_count
    FROM yearly_facts
    UNION ALL
    SELECT 'fact_current_indicators', ['rows_complete'], count(*) FROM system_indicators
)
SELECT table_name, unnest(checks) AS check_name, row_count, 0::BIGINT AS violations FROM checked
