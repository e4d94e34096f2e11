WITH updated AS (${updated_landing})
SELECT unnest([1, 2]) AS run_no, * FROM (${refreshed_gold_totals})
UNION ALL
SELECT 3, * FROM (WITH landing_lines AS (FROM updated) FROM (${refreshed_gold_totals}))
