SELECT row_number() OVER (ORDER BY raw_infection_type)::INTEGER AS infection_id, raw_infection_type
FROM (SELECT DISTINCT raw_infection_type FROM coverage_maps WHERE raw_infection_type IS NOT NULL)
