WITH measured AS (
    SELECT report_year, area_name, sum(total_isolates) AS isolates, ${coverage_measures}
    FROM (${coverage_rows}) WHERE area_name IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT report_year, isolates, ${score} AS score FROM measured
), grid AS (
    SELECT report_year, unnest(range(0, 101, 10))::INTEGER AS score_floor FROM (${reporting_years})
)
SELECT report_year, score_floor,
    count(*) FILTER (score >= score_floor) AS areas_kept,
    count(*) FILTER (score < score_floor) AS areas_masked,
    coalesce(sum(isolates) FILTER (score >= score_floor), 0)::BIGINT AS isolates_kept,
    isolates_kept / nullif(sum(isolates), 0) AS isolate_share
FROM grid LEFT JOIN scored USING (report_year)
GROUP BY report_year, score_floor
