SELECT
    bu, ano, mes_num, tipo_vlr,
    sum(valor)::DECIMAL(28, 2) AS total,
    sum(if(tipo = 'ATACADO', valor, 0))::DECIMAL(28, 2) AS wholesale,
    sum(if(tipo = 'ATACADO', 0, valor))::DECIMAL(28, 2) AS retail,
    wholesale::DOUBLE / nullif(total, 0)::DOUBLE AS wholesale_share,
    count(DISTINCT cnpj) FILTER (tipo = 'ATACADO') AS wholesale_stores,
    count(DISTINCT cnpj) FILTER (tipo IS DISTINCT FROM 'ATACADO') AS retail_stores
FROM programme_values
GROUP BY bu, ano, mes_num, tipo_vlr
