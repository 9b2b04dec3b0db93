SELECT node AS model, split_part(node, '_', 1) AS layer, row_count, column_count, null_cells
FROM table_profiles
WHERE node <> 'budget_plan'
