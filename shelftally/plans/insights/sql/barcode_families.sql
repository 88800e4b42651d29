WITH RECURSIVE barcodes AS (
    SELECT ean_regular
    FROM (
        SELECT ean_regular FROM sales_lines
        UNION SELECT ean_regular FROM product_catalog_typed
        UNION SELECT unnest([ean_regular, outros_eans_validos]) FROM focus_products_typed
    )
    WHERE @digits(ean_regular)
),
coded AS (SELECT DISTINCT codigo, ean_regular FROM sales_lines WHERE codigo != 0),
links AS (
    SELECT a, b
    FROM (
        SELECT x.ean_regular AS a, y.ean_regular AS b FROM coded x JOIN coded y USING (codigo)
        UNION SELECT ean_regular, outros_eans_validos FROM focus_products_typed
        UNION SELECT outros_eans_validos, ean_regular FROM focus_products_typed
    )
    WHERE @digits(a) AND @digits(b)
),
reach AS (
    SELECT ean_regular, ean_regular AS other FROM barcodes
    UNION
    SELECT ean_regular, b FROM reach JOIN links ON a = other
)
SELECT
    reach.ean_regular,
    min(other) AS family_id,
    count(*) AS family_size,
    count(p.row_id) AS listed_count
FROM reach
LEFT JOIN first_products p ON p.ean_regular = other
GROUP BY ALL
