SELECT category_id, category_name FROM silver_categories
