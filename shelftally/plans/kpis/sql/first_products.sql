SELECT * FROM product_catalog_typed
WHERE ean_regular IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ean_regular ORDER BY row_id) = 1
