SELECT category_group_id, category_group_name FROM silver_category_groups
