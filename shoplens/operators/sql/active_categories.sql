SELECT category_id, name FROM categories WHERE is_active ORDER BY name
