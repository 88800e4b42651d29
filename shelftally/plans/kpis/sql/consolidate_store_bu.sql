SELECT
    cnpj, bu, ano, mes_num, tipo_vlr, chain_id, tipo, classificacao_pdv,
    sum(valor)::DECIMAL(28, 2) AS valor,
    meta_positivada,
    (sum(valor) > 0 AND sum(valor) >= coalesce(meta_positivada, 0))::BIGINT AS positivado
FROM programme_values
LEFT JOIN first_threshold_per_bu USING (bu)
GROUP BY cnpj, bu, ano, mes_num, tipo_vlr, chain_id, tipo, classificacao_pdv, meta_positivada
