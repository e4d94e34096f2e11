-- All resistance rows, with non-finite floats as null.
SELECT COLUMNS(lambda c: NOT starts_with(c, 'rate_')),
    if(isfinite(COLUMNS('^rate_.*')), COLUMNS('^rate_.*'), NULL) AS '\0'
FROM pathogen_antibiotic_coverage
