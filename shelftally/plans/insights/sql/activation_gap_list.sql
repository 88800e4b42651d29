WITH spent AS (
    SELECT cnpj, bu, sum(faturamento) AS amount
    FROM programme_lines
    WHERE period >= (SELECT max(period) - 1 FROM programme_lines)
    GROUP BY ALL
),
sellers AS (
    SELECT cnpj, last(codigo_rca ORDER BY period, line_id) AS codigo_rca
    FROM programme_lines
    WHERE codigo_rca IS NOT NULL
    GROUP BY cnpj
),
gaps AS (
    SELECT
        cnpj, bu, codigo_rca,
        coalesce(amount, 0)::DECIMAL(28, 2) AS valor,
        (greatest(meta_positivada::DECIMAL(28, 2), 0.01) - valor)::DECIMAL(28, 2) AS gap
    FROM expand_store_bus
    LEFT JOIN spent USING (cnpj, bu)
    LEFT JOIN sellers USING (cnpj)
    LEFT JOIN first_threshold_per_bu USING (bu)
    WHERE tipo = 'NUMERICA'
)
SELECT *, row_number() OVER (PARTITION BY codigo_rca ORDER BY gap, cnpj, bu) AS rank_no
FROM gaps
WHERE gap > 0
