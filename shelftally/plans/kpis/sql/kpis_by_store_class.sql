-- Each row of "credits" adds its amount to one KPI of one class.
WITH credits AS (
    SELECT classificacao_pdv, 'FATURAMENTO' AS kpi, bu, period, tipo_vlr, valor AS amount
    FROM programme_values
    UNION ALL
    SELECT classificacao_pdv, 'FATURAMENTO_YTD', bu, m.period, tipo_vlr, valor
    FROM programme_values v
    JOIN programme_months m ON m.ano = v.ano AND m.mes_num >= v.mes_num
    UNION ALL
    SELECT classificacao_pdv, 'COBERTURA_PONDERADA', bu, period, tipo_vlr, 1
    FROM programme_values
    LEFT JOIN first_threshold_per_bu USING (bu)
    WHERE tipo = 'PONDERADA'
    GROUP BY classificacao_pdv, bu, period, tipo_vlr, chain_id, meta_positivada
    HAVING sum(valor) > 0 AND sum(valor) >= coalesce(meta_positivada, 0)
    UNION ALL
    SELECT classificacao_pdv, 'COBERTURA_NUMERICA', bu, ano * 12 + mes_num - 1, tipo_vlr, positivado
    FROM rolling_bimester
    JOIN first_stores USING (cnpj)
    UNION ALL
    SELECT classificacao_pdv, 'SORTIMENTO_PONDERADO', bu, period, 'QUANTIDADE', 1
    FROM weighted_focus_lines
    GROUP BY classificacao_pdv, bu, period, chain_id, item
    HAVING sum(quantidade) >= 3
    UNION ALL
    SELECT classificacao_pdv, 'SORTIMENTO_NUMERICO', bu, period, 'QUANTIDADE', 1
    FROM activated_store_categories
),
grid AS (
    SELECT
        unnest((SELECT list(DISTINCT classificacao_pdv) FROM programme_lines)) AS classificacao_pdv,
        kpi, bu, ano, mes_num, tipo_vlr
    FROM kpis_by_bu
)
SELECT
    g.classificacao_pdv,
    coalesce(list_position(['A', 'B', 'C', 'D', 'E'], g.classificacao_pdv), 6)::BIGINT
        AS class_order,
    g.kpi, g.bu, g.ano, g.mes_num, g.tipo_vlr,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS realizado
FROM grid g
LEFT JOIN credits c
    ON c.classificacao_pdv IS NOT DISTINCT FROM g.classificacao_pdv
    AND c.kpi = g.kpi AND c.bu = g.bu AND c.tipo_vlr = g.tipo_vlr
    AND c.period = g.ano * 12 + g.mes_num - 1
GROUP BY ALL
