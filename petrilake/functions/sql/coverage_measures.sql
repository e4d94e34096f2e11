-- The two coverage measures, as aggregates for a select list.
avg(bcis_per_million) AS testing_density,
sum(isolates_with_ast) / nullif(sum(total_isolates), 0) AS ast_completeness
