-- The control totals of gold after a whole refresh from landing_lines.
WITH ${silver_layer}
SELECT table_name, row_count, int_total FROM (${silver_to_gold_load})
