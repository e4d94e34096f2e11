-- The reliability score, as an expression over the two coverage measures.
40 * coalesce((${readiness}), 0)
+ 40 * coalesce(ast_completeness, 0)
+ 20 * least(coalesce(testing_density, 0) / 500, 1)
