WITH repeated AS (
    SELECT
        'product_catalog' AS table_name, ean_regular AS key_value,
        count(*) AS copy_count, count(DISTINCT {'ppa': ppa, 'bu': bu}) AS variant_count
    FROM product_catalog_typed
    GROUP BY ean_regular
    UNION ALL
    SELECT
        'store_registry', cnpj,
        count(*), count(DISTINCT row(cnpj_rede, hc, fr, bpc, tipo, classificacao_pdv, grupo))
    FROM store_registry_typed
    GROUP BY cnpj
),
sold AS (
    SELECT
        unnest(['product_catalog', 'store_registry']) AS table_name,
        unnest([ean_regular, cnpj]) AS key_value,
        faturamento
    FROM sales_lines
)
SELECT
    r.table_name, r.key_value, copy_count, variant_count,
    count(faturamento) AS line_count,
    count(faturamento) * (copy_count - 1) AS extra_rows,
    (coalesce(sum(faturamento), 0) * (copy_count - 1))::DECIMAL(28, 2) AS extra_faturamento
FROM repeated r
LEFT JOIN sold s ON s.table_name = r.table_name AND s.key_value IS NOT DISTINCT FROM r.key_value
WHERE copy_count > 1
GROUP BY r.table_name, r.key_value, copy_count, variant_count
