WITH versions AS (
    SELECT file_path, min(drop_id) AS drop_id
    FROM export_drops
    WHERE regexp_matches(file_path, '(^|/)Testing coverage by bacterial [^/]*$')
    GROUP BY file_path, file_text
), stored AS (
    WITH landing_lines AS (${ordered_file_lines})
    SELECT drop_id, line_no, ints[7] AS total_bcis, floats[11] AS rate_median
    FROM (${classified_lines}) WHERE outcome = 'kept'
)
SELECT file_path, count(DISTINCT drop_id) AS versions, count(line_no) AS stored_rows,
    sum(total_bcis)::BIGINT AS isolates, avg(rate_median) AS resistance_avg
FROM versions LEFT JOIN stored USING (drop_id)
GROUP BY file_path
