WITH buyers AS (
    SELECT
        cnpj,
        count(*) AS line_count,
        sum(s.faturamento)::DECIMAL(28, 2) AS faturamento,
        sum(if(p.row_id IS NULL, 0, s.faturamento))::DECIMAL(28, 2) AS listed_faturamento,
        last(codigo_rca ORDER BY received_at, line_id) FILTER (codigo_rca IS NOT NULL) AS codigo_rca
    FROM sales_lines s
    LEFT JOIN first_products p USING (ean_regular)
    ANTI JOIN store_registry_typed USING (cnpj)
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj
)
SELECT *, row_number() OVER (ORDER BY listed_faturamento DESC, cnpj) AS rank_no FROM buyers
