WITH volumes AS (
    SELECT report_year, pathogen_name, sum(total_bcis)::BIGINT AS isolates
    FROM pathogen_infection_coverage
    WHERE report_year BETWEEN 2019 AND 2023 AND pathogen_name IS NOT NULL AND total_bcis IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    dense_rank() OVER (PARTITION BY report_year ORDER BY isolates DESC)::INTEGER AS volume_rank,
    isolates / nullif(sum(isolates) OVER (PARTITION BY report_year), 0) AS volume_share
FROM volumes
