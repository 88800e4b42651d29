SELECT
    line_id, ano, mes_num, cnpj, chain_id, tipo, classificacao_pdv, ean_regular, bu, ppa,
    venda, faturamento, quantidade, codigo_rca, codigo_supervisor, period
FROM sales_lines
JOIN first_products USING (ean_regular)
JOIN expand_store_bus USING (cnpj, bu)
WHERE period IS NOT NULL
