SELECT
    CASE grouping(codigo_supervisor, codigo_rca)
        WHEN 0 THEN 'seller' WHEN 1 THEN 'supervisor' ELSE 'total'
    END AS level_name,
    bu, ano, mes_num, tipo_vlr, codigo_supervisor, codigo_rca,
    sum(valor)::DECIMAL(28, 2) AS valor,
    count(DISTINCT cnpj) AS buyer_count
FROM programme_values
GROUP BY bu, ano, mes_num, tipo_vlr, ROLLUP (codigo_supervisor, codigo_rca)
