-- One row per line that becomes a silver row, and number column of its layout.
SELECT file_path, line_no, line_text, family, name_year, len(cells) AS cell_count, width,
    column_name,
    bare[place] AS cell, if(is_int, ints[place]::DOUBLE, floats[place]::DOUBLE) AS number
FROM (${classified_lines}) JOIN (${layout_numbers}) USING (family)
WHERE outcome = 'kept' AND (family <> 'indicators' OR contains(line_text, ','))
