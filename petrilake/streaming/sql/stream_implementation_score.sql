WITH landing_lines AS (${latest_drop_lines})
SELECT file_path, indicator_name, count(*) AS entry_count,
    sum(percentage) FILTER (status = 'Available') / 100 AS implementation_score
FROM (${indicator_records})
GROUP BY file_path, indicator_name
