WITH names AS (
    SELECT area_name, count(*) AS row_count FROM coverage_maps
    WHERE area_name IS NOT NULL GROUP BY ALL
), split AS (
    SELECT *, [
        {'text': p, 'code': TRY_CAST('0x' || regexp_extract(p, '^<U\+(.{4})>$', 1) AS INTEGER)}
        FOR p IN regexp_extract_all(area_name, '(?s)<U\+[0-9A-Fa-f]{4}>|.')
    ] AS pieces
    FROM names
), decoded AS (
    SELECT area_name,
        array_to_string([
            if(p.code > 0 AND p.code NOT BETWEEN 55296 AND 57343, chr(p.code), p.text)
                FOR p IN pieces
        ], '') AS decoded_name,
        len([p FOR p IN pieces IF p.code > 0 AND p.code NOT BETWEEN 55296 AND 57343])::INTEGER
            AS escape_count,
        row_count
    FROM split
)
SELECT *, count(*) OVER (PARTITION BY decoded_name) AS spellings FROM decoded
