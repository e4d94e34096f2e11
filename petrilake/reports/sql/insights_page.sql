WITH years AS (
    SELECT * FROM slicer_selections JOIN (${reporting_years})
        ON coalesce(len(report_years), 0) = 0 OR list_contains(report_years, report_year)
), signals AS (
    SELECT * FROM (
        SELECT 'amr' AS fact, * FROM (${keyed_resistance})
        UNION ALL BY NAME SELECT 'pathogen' AS fact, * FROM (${keyed_pathogens})
    )
    LEFT JOIN (${dim_infection}) USING (infection_id)
    LEFT JOIN (${dim_pathogen}) USING (pathogen_id)
    LEFT JOIN (${dim_antibiotic}) USING (antibiotic_id)
    JOIN years USING (report_year)
    WHERE (coalesce(len(specimens), 0) = 0 OR list_contains(specimens, raw_infection_type))
        AND (coalesce(len(pathogens), 0) = 0 OR list_contains(pathogens, pathogen_name))
), rates AS (
    SELECT * FROM signals WHERE fact = 'amr'
        AND (coalesce(len(antibiotics), 0) = 0 OR list_contains(antibiotics, antibiotic_name))
), trend AS (
    SELECT selection_id, report_year, resistance_avg, ${score} AS reliability_score
    FROM years
    LEFT JOIN (
        SELECT selection_id, report_year, avg(rate_median) AS resistance_avg FROM rates GROUP BY ALL
    ) USING (selection_id, report_year)
    LEFT JOIN (
        SELECT selection_id, report_year, ${coverage_measures}
        FROM (${passing_coverage}) GROUP BY ALL
    ) USING (selection_id, report_year)
), visuals AS (
    SELECT 'heatmap' AS visual, selection_id, pathogen_name, antibiotic_name,
        avg(rate_median) AS resistance_avg
    FROM rates GROUP BY selection_id, pathogen_name, antibiotic_name
    UNION ALL BY NAME
    SELECT 'trend' AS visual, *, if(reliability_score >= 40, resistance_avg, NULL) AS strict_trend
    FROM trend
    UNION ALL BY NAME
    SELECT 'ranking' AS visual, selection_id, pathogen_name, sum(total_bcis)::BIGINT AS isolates,
        dense_rank() OVER (PARTITION BY selection_id ORDER BY isolates DESC)::INTEGER AS volume_rank
    FROM signals WHERE fact = 'pathogen' AND pathogen_name IS NOT NULL AND total_bcis IS NOT NULL
    GROUP BY selection_id, pathogen_name
)
SELECT selection_id, visual, report_year, pathogen_name, antibiotic_name, resistance_avg,
    reliability_score, strict_trend, isolates, volume_rank
FROM visuals
