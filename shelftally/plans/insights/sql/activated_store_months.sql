SELECT cnpj, bu, ano * 12 + mes_num - 1 AS period, valor
FROM consolidate_store_bu
WHERE tipo_vlr = 'FATURAMENTO' AND positivado = 1 AND tipo IS DISTINCT FROM 'ATACADO'
