WITH chosen_years AS (${reporting_years}) SELECT * FROM (${gold_totals})
