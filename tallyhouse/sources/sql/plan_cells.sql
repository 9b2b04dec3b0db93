SELECT budget_id, category_id, strptime(header, 'm%Y_%m')::DATE AS month, cell
FROM (UNPIVOT budget_plan ON COLUMNS('^m[0-9]') INTO NAME header VALUE cell)
