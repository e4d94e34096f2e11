WITH ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(volume) OVER largest_first AS reached,
        sum(volume) OVER (PARTITION BY report_year, raw_infection_type) AS whole
    FROM (${reported_volumes})
    WINDOW largest_first AS (
        PARTITION BY report_year, raw_infection_type ORDER BY volume DESC, area_name
    )
)
SELECT report_year, raw_infection_type, count(*) AS areas, sum(volume)::BIGINT AS isolates,
    sum(volume) FILTER (place <= 5) / sum(volume) AS top5_share,
    min(place) FILTER (reached * 5 >= whole * 4) AS areas_for_80
FROM ranked
GROUP BY ALL
