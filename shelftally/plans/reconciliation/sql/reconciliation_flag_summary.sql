SELECT
    possui_ppa_cadastrada_vd, ppa_com_venda_bu, cnpj_fora_da_base_de_lojas, cnpj_sem_venda, bu,
    count(*) AS detail_rows,
    count(DISTINCT cnpj) AS store_count,
    count(DISTINCT ean_regular) AS barcode_count,
    coalesce(sum(venda::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS venda,
    coalesce(sum(faturamento::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS faturamento
FROM reconciliation_detail
GROUP BY ALL
