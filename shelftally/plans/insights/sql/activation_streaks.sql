WITH months AS (
    SELECT *, period - row_number() OVER (PARTITION BY cnpj, bu ORDER BY period) AS run
    FROM activated_store_months
)
SELECT
    cnpj, bu,
    min(@month_label(period)) AS first_month,
    max(@month_label(period)) AS last_month,
    count(*) AS month_count,
    sum(valor)::DECIMAL(28, 2) AS faturamento,
    max(period) = (SELECT max(period) FROM programme_lines) AS is_current
FROM months
GROUP BY cnpj, bu, run
