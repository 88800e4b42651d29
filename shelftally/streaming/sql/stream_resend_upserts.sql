SELECT
    cnpj, ano, mes_num,
    max(age) AS version_count,
    arg_min(source_file, age) AS source_file,
    count(*) FILTER (age = 1) AS line_count,
    (sum(vlr_venda::DECIMAL(18, 2)) FILTER (age = 1))::DECIMAL(28, 2) AS venda,
    (sum(vlr_faturamento::DECIMAL(18, 2)) FILTER (age = 1))::DECIMAL(28, 2) AS faturamento
FROM accepted_resends
GROUP BY ALL
