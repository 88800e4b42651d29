WITH months AS (
    SELECT bu, ano, mes_num, tipo_vlr, coalesce(sum(valor), 0)::DECIMAL(28, 2) AS valor
    FROM bu_month_values
    LEFT JOIN programme_values USING (bu, ano, mes_num, tipo_vlr)
    GROUP BY ALL
)
SELECT
    *,
    (sum(valor) OVER (PARTITION BY bu, tipo_vlr, ano ORDER BY mes_num))::DECIMAL(28, 2) AS valor_ytd
FROM months
