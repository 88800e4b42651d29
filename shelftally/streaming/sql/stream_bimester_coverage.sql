WITH stores AS (
    SELECT cnpj, bu, closing, sum(faturamento) AS valor
    FROM (SELECT *, unnest([period, period + 1]) AS closing FROM programme_lines)
    WHERE tipo = 'NUMERICA'
    GROUP BY ALL
)
SELECT
    bu, closing // 12 AS ano, closing % 12 + 1 AS mes_num,
    count(*) AS buying_stores,
    count(*) FILTER (valor > 0 AND valor >= coalesce(meta_positivada, 0)) AS activated_stores
FROM stores
LEFT JOIN first_threshold_per_bu USING (bu)
GROUP BY bu, closing
