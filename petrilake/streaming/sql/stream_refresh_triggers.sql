WITH arrivals AS (
    SELECT split_part(file_path, '/', 1) AS network, file_path, landed_at, drop_id FROM export_drops
), flagged AS (
    SELECT *,
        landed_at > lag(landed_at) OVER (PARTITION BY network ORDER BY landed_at, drop_id)
            + INTERVAL 30 MINUTE AS after_pause
    FROM arrivals
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause)
            OVER (PARTITION BY network ORDER BY landed_at, drop_id) AS burst
    FROM flagged
)
SELECT network, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    count(*) AS drop_count, count(DISTINCT file_path) AS file_count
FROM numbered
GROUP BY network, burst
