SELECT family, outcome, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
    count(if(is_int, ints[place], floats[place])) AS data_like
FROM (${classified_lines}) JOIN (${layout_numbers}) USING (family)
WHERE place = width
GROUP BY family, outcome
