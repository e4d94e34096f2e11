-- The trimmed cells in list bare, read as ints and as floats, for a select list.
[TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) FOR c IN bare] AS ints,
[
    CASE
        WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(c AS FLOAT))
        THEN TRY_CAST(c AS FLOAT)
    END
    FOR c IN bare
] AS floats
