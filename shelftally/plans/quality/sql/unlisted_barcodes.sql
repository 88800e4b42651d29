WITH lines AS (
    SELECT * FROM sales_lines ANTI JOIN product_catalog_typed USING (ean_regular)
    WHERE ean_regular IS NOT NULL
),
usual AS (
    SELECT ean_regular, codigo AS usual_codigo
    FROM lines
    WHERE codigo != 0
    GROUP BY ean_regular, codigo
    QUALIFY row_number() OVER (PARTITION BY ean_regular ORDER BY count(*) DESC, codigo) = 1
)
SELECT
    ean_regular,
    count(*) AS line_count,
    count(DISTINCT cnpj) AS buyer_count,
    sum(lines.faturamento)::DECIMAL(28, 2) AS faturamento,
    max(@month_label(period)) AS last_month,
    usual_codigo,
    row_number() OVER (ORDER BY sum(lines.faturamento) DESC, ean_regular) AS rank_no
FROM lines
LEFT JOIN usual USING (ean_regular)
GROUP BY ean_regular, usual_codigo
