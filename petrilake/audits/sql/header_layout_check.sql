WITH files AS (
    SELECT file_path, family,
        lower(regexp_replace(
            arg_min(line_text, line_no) FILTER (outcome = 'header'), '[^A-Za-z0-9,]', '', 'g'
        )) AS clean_header
    FROM (${classified_lines})
    WHERE family <> 'other'
    GROUP BY ALL
), usual_headers AS (
    SELECT family, clean_header AS usual FROM files WHERE clean_header IS NOT NULL
    GROUP BY family, clean_header
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY count(*) DESC, clean_header) = 1
)
SELECT file_path, family, clean_header,
    CASE
        WHEN clean_header IS NULL THEN 'missing'
        WHEN clean_header = usual THEN 'usual'
        WHEN list_sort(string_split(clean_header, ',')) = list_sort(string_split(usual, ','))
            THEN 'reordered'
        ELSE 'different'
    END AS verdict
FROM files LEFT JOIN usual_headers USING (family)
