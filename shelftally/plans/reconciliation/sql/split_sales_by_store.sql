SELECT
    line_id,
    if(cnpj IN (SELECT cnpj FROM store_registry_typed), 'known', 'unknown') AS side,
    cnpj, venda, faturamento
FROM sales_lines
