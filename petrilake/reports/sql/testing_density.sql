SELECT area_name, raw_infection_type,
    count(bcis_per_million) AS value_count, avg(bcis_per_million) AS testing_density
FROM (${coverage_rows})
GROUP BY ALL
