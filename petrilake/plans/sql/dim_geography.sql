SELECT row_number() OVER (ORDER BY area_name)::INTEGER AS geography_id, area_name
FROM (SELECT DISTINCT area_name FROM coverage_maps WHERE area_name IS NOT NULL)
