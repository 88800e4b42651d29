SELECT
    codigo, ean_regular,
    count(*) AS line_count,
    count(*) OVER (PARTITION BY codigo) AS barcodes_of_code,
    count(*) OVER (PARTITION BY ean_regular) AS codes_of_barcode,
    row_number() OVER (PARTITION BY codigo ORDER BY count(*) DESC, ean_regular) = 1 AS is_main,
    bool_or(p.row_id IS NOT NULL) AS listed
FROM sales_lines
LEFT JOIN first_products p USING (ean_regular)
WHERE codigo != 0 AND @digits(ean_regular)
GROUP BY codigo, ean_regular
QUALIFY barcodes_of_code > 1 OR codes_of_barcode > 1
