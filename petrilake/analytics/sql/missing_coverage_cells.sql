WITH series AS (
    SELECT area_name,
        unnest((SELECT list(DISTINCT raw_infection_type) FROM coverage_maps
            WHERE raw_infection_type <> '')) AS raw_infection_type
    FROM (SELECT DISTINCT area_name FROM coverage_maps WHERE area_name <> '')
), expected AS (
    SELECT *, unnest(range(2019, 2024))::INTEGER AS report_year FROM series
), found AS (
    SELECT area_name, raw_infection_type, report_year, count(*) AS n, max(total_isolates) AS most
    FROM coverage_maps GROUP BY ALL
)
SELECT area_name, raw_infection_type, report_year,
    CASE WHEN n IS NULL THEN 'absent' WHEN most IS NULL THEN 'blank' ELSE 'zero' END AS missing_kind
FROM expected LEFT JOIN found USING (area_name, raw_infection_type, report_year)
WHERE coalesce(most, 0) <= 0
