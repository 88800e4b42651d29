WITH products AS (
    SELECT
        bu, ano, mes_num, ean_regular,
        sum(faturamento)::DECIMAL(28, 2) AS faturamento,
        sum(quantidade)::BIGINT AS quantidade
    FROM programme_lines
    GROUP BY ALL
)
SELECT
    bu, ano, mes_num,
    row_number() OVER (bu_month ORDER BY faturamento DESC, ean_regular) AS rank_no,
    ean_regular, faturamento, quantidade,
    faturamento::DOUBLE / nullif(sum(faturamento) OVER bu_month, 0)::DOUBLE AS revenue_share,
    sortimento
FROM products
JOIN (SELECT DISTINCT ean_regular, sortimento FROM product_base) USING (ean_regular)
WINDOW bu_month AS (PARTITION BY bu, ano, mes_num)
QUALIFY rank_no <= 10
