SELECT budget_id, category_id, month AS budget_month, cell::DOUBLE AS budget_amount FROM plan_cells
