WITH goals AS (
    SELECT
        row_id, kpi, bu,
        (SELECT max(period) // 12 FROM programme_lines) AS ano,
        (SELECT max(period) % 12 + 1 FROM programme_lines) AS mes_num,
        if(kpi LIKE 'SORTIMENTO%', 'QUANTIDADE', 'FATURAMENTO') AS tipo_vlr,
        ganho_100::DECIMAL(18, 2) AS meta,
        ganho_50::DECIMAL(18, 2) AS half,
        ganho_30::DECIMAL(18, 2) AS third
    FROM kpi_targets_typed
),
scored AS (
    SELECT goals.*, coalesce(realizado, 0)::DECIMAL(28, 2) AS realizado
    FROM goals
    LEFT JOIN kpis_by_bu USING (kpi, bu, ano, mes_num, tipo_vlr)
)
SELECT
    row_id, kpi, bu, ano, mes_num, meta, realizado,
    (realizado * 100)::DOUBLE / nullif(meta, 0)::DOUBLE AS pct_atingimento,
    CASE
        WHEN meta = 0 THEN 'SEM_META' WHEN realizado >= meta THEN 'ATINGIDO' ELSE 'NAO_ATINGIDO'
    END AS status,
    CASE
        WHEN meta > 0 AND meta <= realizado THEN 100
        WHEN half > 0 AND half <= realizado THEN 50
        WHEN third > 0 AND third <= realizado THEN 30
        ELSE 0
    END::BIGINT AS faixa_de_ganho
FROM scored
