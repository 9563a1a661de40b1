-- Every product, unchanged.
SELECT * FROM product_catalog
