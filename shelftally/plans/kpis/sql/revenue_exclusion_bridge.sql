SELECT
    coalesce(period // 12, 0) AS ano,
    coalesce(period % 12 + 1, 0) AS mes_num,
    outcome,
    count(*) AS line_count,
    sum(venda)::DECIMAL(28, 2) AS venda,
    sum(faturamento)::DECIMAL(28, 2) AS faturamento
FROM line_outcomes
GROUP BY period, outcome
