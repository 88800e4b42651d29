SELECT kpi, bu, ano, mes_num, tipo_vlr, realizado::DECIMAL(28, 2) AS realizado
FROM (
    SELECT 'FATURAMENTO' AS kpi, bu, ano, mes_num, tipo_vlr, valor AS realizado FROM revenue_ytd
    UNION ALL
    SELECT 'FATURAMENTO_YTD', bu, ano, mes_num, tipo_vlr, valor_ytd FROM revenue_ytd
    UNION ALL
    SELECT 'COBERTURA_PONDERADA', bu, ano, mes_num, tipo_vlr, activated_chains
    FROM weighted_coverage
    UNION ALL
    SELECT 'COBERTURA_NUMERICA', bu, ano, mes_num, tipo_vlr, activated_bimester
    FROM numeric_coverage
    UNION ALL
    SELECT 'SORTIMENTO_PONDERADO', bu, ano, mes_num, 'QUANTIDADE', activated_items
    FROM weighted_assortment
    UNION ALL
    SELECT 'SORTIMENTO_NUMERICO', bu, ano, mes_num, 'QUANTIDADE', activated_categories
    FROM numeric_assortment
)
