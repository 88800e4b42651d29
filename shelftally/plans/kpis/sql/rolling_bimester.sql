SELECT
    cnpj, v.bu, m.ano, m.mes_num, tipo_vlr,
    sum(if(v.period = m.period, valor, 0))::DECIMAL(28, 2) AS valor_mes,
    sum(valor)::DECIMAL(28, 2) AS valor,
    (sum(valor) > 0 AND sum(valor) >= coalesce(meta_positivada, 0))::BIGINT AS positivado
FROM programme_values v
JOIN programme_months m ON v.period BETWEEN m.period - 1 AND m.period
LEFT JOIN first_threshold_per_bu t ON t.bu = v.bu
WHERE tipo = 'NUMERICA'
GROUP BY cnpj, v.bu, m.ano, m.mes_num, tipo_vlr, meta_positivada
