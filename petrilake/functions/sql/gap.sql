-- The critical gap flag, as an expression over the two coverage measures.
(coalesce(testing_density, 0) < 50 AND coalesce(ast_completeness, 0) < 0.5)
