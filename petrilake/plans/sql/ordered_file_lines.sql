WITH split AS (
    SELECT drop_id, file_path,
        string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\n|\r') AS pieces
    FROM export_drops
), numbered AS (
    SELECT drop_id, file_path, len(pieces) AS last_no,
        generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line_text
    FROM split
)
SELECT drop_id, file_path, line_no, line_text
FROM numbered
WHERE line_no < last_no OR line_text <> ''
