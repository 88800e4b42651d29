SELECT
    cnpj, bu, e.chain_id, e.tipo,
    if(max(period) IS NULL, 'never_bought', 'stopped') AS status,
    max(@month_label(period)) AS last_month,
    coalesce(sum(faturamento), 0)::DECIMAL(28, 2) AS past_faturamento
FROM expand_store_bus e
LEFT JOIN programme_lines USING (cnpj, bu)
GROUP BY cnpj, bu, e.chain_id, e.tipo
HAVING max(period) IS NULL OR max(period) < (SELECT max(period) - 1 FROM programme_lines)
