SELECT
    line_id,
    if(ean_regular IN (SELECT ean_regular FROM product_catalog_typed), 'inside', 'outside') AS side,
    ean_regular, venda, faturamento
FROM sales_lines
