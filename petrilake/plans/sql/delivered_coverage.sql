-- The coverage records of all deliveries, superseded ones included.
WITH landing_lines AS (${ordered_file_lines})
SELECT records.*, landed_at FROM (${coverage_records}) AS records JOIN export_drops USING (drop_id)
