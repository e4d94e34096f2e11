WITH names AS (
    SELECT area_name, false AS is_new FROM coverage_maps WHERE area_name IS NOT NULL
    UNION ALL
    SELECT area_name, true FROM (${delivered_coverage})
)
SELECT row_number() OVER (ORDER BY min(is_new), area_name)::INTEGER AS geography_id,
    area_name, min(is_new) AS is_new
FROM names
GROUP BY area_name
