SELECT family, column_name,
    count(*) FILTER (cell IS NULL) AS absent_cells,
    count(*) FILTER (cell = '') AS empty_cells,
    count(*) FILTER (cell = 'NA') AS na_cells,
    count(*) FILTER (cell = '-') AS dash_cells,
    count(number) AS valid_cells,
    count(*) FILTER (number IS NULL AND cell NOT IN ('', 'NA', '-')) AS unreadable_cells,
    min(number) AS least_value, max(number) AS greatest_value
FROM (${number_cells})
GROUP BY family, column_name
