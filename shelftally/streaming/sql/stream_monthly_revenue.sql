SELECT
    bu, ano, mes_num,
    count(*) AS line_count,
    sum(l.venda)::DECIMAL(28, 2) AS venda,
    sum(l.faturamento)::DECIMAL(28, 2) AS faturamento,
    (sum(sum(l.faturamento)) OVER (PARTITION BY bu, ano ORDER BY mes_num))::DECIMAL(28, 2)
        AS faturamento_ytd
FROM programme_lines l
GROUP BY bu, ano, mes_num
