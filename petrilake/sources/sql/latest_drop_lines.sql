-- The lines of each path's latest delivery.
SELECT * FROM (${ordered_file_lines})
WHERE drop_id IN (SELECT drop_id FROM (${latest_drops}))
