SELECT indicator_name, status, cta_count, percentage FROM (${indicator_records})
