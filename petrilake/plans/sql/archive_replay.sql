WITH updated AS (${updated_landing})
FROM (WITH landing_lines AS (FROM updated) SELECT * FROM (${bronze_to_silver_load}))
