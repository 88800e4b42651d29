WITH cells AS (
    SELECT
        'sellout_lines' AS table_name,
        unnest(['ano', 'mes_num', 'codigo', 'vlr_venda', 'vlr_faturamento', 'quantidade'])
            AS column_name,
        unnest([ano, mes_num, codigo, vlr_venda, vlr_faturamento, quantidade]) AS cell
    FROM sellout_lines
    UNION ALL
    SELECT 'store_registry', unnest(['hc', 'fr', 'bpc']), unnest([hc, fr, bpc]) FROM store_registry
    UNION ALL
    SELECT 'bu_thresholds', 'valor_minimo', valor_minimo FROM bu_thresholds
    UNION ALL
    SELECT
        'kpi_targets',
        unnest(['ganho_100', 'ganho_50', 'ganho_30']),
        unnest([ganho_100, ganho_50, ganho_30])
    FROM kpi_targets
),
texts AS (
    SELECT
        table_name, column_name, cell, count(*) AS copies,
        if(
            regexp_matches(column_name, '^(vlr|ganho)_'),
            @read_money(cell),
            (@read_int(cell))::DOUBLE
        ) AS typed
    FROM cells
    GROUP BY table_name, column_name, cell
)
SELECT
    table_name, column_name,
    CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN typed IS NULL THEN 'unreadable'
        WHEN typed != @number(cell) THEN 'altered'
        ELSE 'clean'
    END AS outcome,
    sum(copies)::BIGINT AS cell_count,
    first(cell ORDER BY copies DESC, cell) AS commonest_cell
FROM texts
GROUP BY ALL
