SELECT
    codigo_rca, ano, mes_num,
    count(*) AS line_count,
    count(*) FILTER (l.faturamento <= 0) AS uninvoiced_lines,
    count(*) FILTER (l.faturamento > 0 AND l.faturamento < l.venda) AS short_lines,
    sum(l.venda)::DECIMAL(28, 2) AS venda,
    sum(l.faturamento)::DECIMAL(28, 2) AS faturamento,
    sum(greatest(l.venda::DECIMAL(28, 2) - l.faturamento, 0))::DECIMAL(28, 2) AS shortfall,
    sum(l.faturamento)::DOUBLE / sum(l.venda)::DOUBLE AS fill_rate
FROM programme_lines l
WHERE l.venda > 0
GROUP BY ALL
