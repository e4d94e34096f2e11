SELECT pathogen_name,
    avg(rate_median) FILTER (antibiotic_name = 'Velomycin') AS velomycin,
    avg(rate_median) FILTER (antibiotic_name = 'Tarnacillin') AS tarnacillin,
    avg(rate_median) FILTER (antibiotic_name = 'Quorapenem') AS quorapenem,
    avg(rate_median) FILTER (antibiotic_name = 'Dexoroxacin') AS dexoroxacin,
    avg(rate_median) FILTER (antibiotic_name = 'Ombracycline') AS ombracycline,
    avg(rate_median) FILTER (antibiotic_name = 'Zilvactam') AS zilvactam,
    avg(rate_median) FILTER (antibiotic_name NOT IN (
        'Velomycin', 'Tarnacillin', 'Quorapenem', 'Dexoroxacin', 'Ombracycline', 'Zilvactam'
    )) AS other_antibiotics,
    avg(rate_median) AS all_antibiotics
FROM (${resistance_rows})
GROUP BY pathogen_name
