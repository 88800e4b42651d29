WITH merged_values AS (
    SELECT
        cnpj, bu, ano, mes_num,
        unnest(['VENDA', 'FATURAMENTO']) AS tipo_vlr,
        unnest([vlr_venda, vlr_faturamento])::DECIMAL(18, 2) AS amount
    FROM merge_sales_resends
    JOIN first_products USING (ean_regular)
    JOIN expand_store_bus USING (cnpj, bu)
    WHERE ano BETWEEN 1000 AND 9999 AND mes_num BETWEEN 1 AND 12
),
merged AS (
    SELECT
        cnpj, bu, ano, mes_num, tipo_vlr,
        sum(amount)::DECIMAL(28, 2) AS valor,
        (valor > 0 AND valor >= coalesce(meta_positivada, 0))::BIGINT AS positivado
    FROM merged_values
    LEFT JOIN first_threshold_per_bu USING (bu)
    GROUP BY cnpj, bu, ano, mes_num, tipo_vlr, meta_positivada
)
SELECT
    cnpj, bu, ano, mes_num, tipo_vlr,
    CASE
        WHEN b.valor IS NULL THEN 'insert' WHEN a.valor IS NULL THEN 'delete' ELSE 'update'
    END AS change_type,
    b.valor AS valor_before, b.positivado AS positivado_before,
    a.valor AS valor_after, a.positivado AS positivado_after
FROM consolidate_store_bu b
FULL JOIN merged a USING (cnpj, bu, ano, mes_num, tipo_vlr)
WHERE b.valor IS DISTINCT FROM a.valor
