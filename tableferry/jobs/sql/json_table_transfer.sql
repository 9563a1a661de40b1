-- The delivered columns of every product, unchanged.
SELECT product_key, sku_id, unit_cost, weight_kg, tags, size_mm, description FROM product_catalog
