SELECT table_name, kpi, tipo_vlr, ano, count(*) AS row_count, sum(valor)::DECIMAL(28, 2) AS total
FROM (
    SELECT 'base_df_geral' AS table_name, 'VALOR' AS kpi, tipo_vlr, ano, valor
    FROM consolidate_store_bu
    UNION ALL
    SELECT 'dataframe_kip_final', kpi, tipo_vlr, ano, realizado FROM kpis_by_store_class
    UNION ALL
    SELECT 'principal_kpi', kpi, tipo_vlr, ano, realizado FROM kpis_by_bu
)
GROUP BY ALL
