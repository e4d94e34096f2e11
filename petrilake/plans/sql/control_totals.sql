-- Totals for each of `tables`, from `cells`, which lists every row's values by type.
SELECT table_name,
    count(ints) AS row_count,
    coalesce(sum(
        len(ints) + len(floats) + len(texts)
        - list_count(ints) - list_count(floats) - list_count(texts)
    ), 0)::BIGINT AS null_cells,
    coalesce(sum(list_sum(ints)), 0)::BIGINT AS int_total,
    coalesce(sum(list_sum(floats)), 0) AS float_total,
    coalesce(sum(list_sum([length(t) FOR t IN texts])), 0)::BIGINT AS text_chars
FROM tables LEFT JOIN cells USING (table_name)
GROUP BY table_name
