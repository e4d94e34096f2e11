-- Every line of landing_lines with its file's family, its outcome, and its cells read as numbers.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM landing_lines
), grouped AS (
    SELECT *,
        CASE
            WHEN starts_with(file_name, 'Global maps ') THEN 'maps'
            WHEN file_name = 'Testing coverage by infection type_All.csv' THEN 'macro'
            WHEN starts_with(file_name, 'Testing coverage by bacterial ') THEN 'antibiotic'
            WHEN starts_with(file_name, 'Testing coverage by infection type and bacterial pathogen')
                THEN 'pathogen'
            WHEN file_name = 'Implementation indicators_All.csv' THEN 'indicators'
            WHEN file_name = 'Numbers of CTAs reporting data_All.csv' THEN 'reporting'
            ELSE 'other'
        END AS family
    FROM named
), split AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(line_text, '[[:space:]]*') THEN 'blank'
            WHEN contains(line_text, 'Filters') OR contains(line_text, 'filter:') THEN 'preamble'
            WHEN contains(line_text, CASE family
                WHEN 'maps' THEN 'CountryTerritoryArea' WHEN 'indicators' THEN 'Names'
                    ELSE 'Year' END
            ) THEN 'header'
            ELSE 'kept'
        END AS outcome,
        string_split(
            if(family IN ('indicators', 'reporting'), line_text, replace(line_text, '"', '')), ','
        ) AS cells
    FROM grouped
), trimmed AS (
    SELECT *, [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR c IN cells] AS bare
    FROM split
)
SELECT *,
    TRY_CAST(regexp_extract(file_name, '_([0-9]{4})-', 1) AS INTEGER) AS name_year,
    regexp_extract(file_name, '-([A-Z]+)\.csv', 1) AS name_specimen,
    ${cell_numbers}
FROM trimmed
