WITH items AS (
    SELECT cnpj, ean_regular, ano, mes_num, bu, period, sum(quantidade)::BIGINT AS quantidade
    FROM programme_lines
    WHERE tipo IS DISTINCT FROM 'ATACADO'
    GROUP BY ALL
)
SELECT
    i.* EXCLUDE (period),
    (i.quantidade >= 3)::BIGINT AS positivado,
    i.quantidade + coalesce(b.quantidade, 0) AS quantidade_bimestre,
    (quantidade_bimestre >= 3)::BIGINT AS positivado_bimestre
FROM items i
LEFT JOIN items b ON b.cnpj = i.cnpj AND b.ean_regular = i.ean_regular AND b.period = i.period - 1
