WITH lines AS (
    SELECT
        line_id, ean_regular, ano, quantidade,
        (venda::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        vlr_venda / quantidade AS unit_price
    FROM sales_lines
    WHERE period IS NOT NULL AND @digits(ean_regular) AND venda > 0 AND quantidade > 0
),
medians AS (
    SELECT * FROM lines
    WINDOW product_year AS (PARTITION BY ean_regular, ano)
    QUALIFY count(*) OVER product_year >= 10
        AND row_number() OVER (product_year ORDER BY (cents << 66) // quantidade, quantidade)
            = (count(*) OVER product_year + 1) // 2
)
SELECT
    l.line_id, ean_regular, ano, l.unit_price, m.unit_price AS median_price,
    CASE
        WHEN l.cents * m.quantidade > 3 * m.cents * l.quantidade THEN 'high'
        WHEN 3 * l.cents * m.quantidade < m.cents * l.quantidade THEN 'low'
    END AS direction
FROM lines l
JOIN medians m USING (ean_regular, ano)
WHERE direction IS NOT NULL
