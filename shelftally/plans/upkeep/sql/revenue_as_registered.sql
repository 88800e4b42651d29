WITH lines AS (
    SELECT
        cnpj, bu, ano, mes_num, faturamento,
        (
            SELECT max(edition_date) FROM store_editions
            WHERE strftime(edition_date, '%Y%m%d')::BIGINT <= @month_label(period) * 100 + 1
        ) AS edition_date
    FROM sales_lines
    JOIN first_products USING (ean_regular)
    JOIN business_units USING (bu)
    WHERE period IS NOT NULL
),
judged AS (
    SELECT
        l.*,
        coalesce(CASE l.bu WHEN 'HC' THEN hc WHEN 'FR' THEN fr ELSE bpc END = 1, false) AS was_in,
        n.cnpj IS NOT NULL AS is_in
    FROM lines l
    LEFT JOIN edition_listings e ON e.edition_date = l.edition_date AND e.cnpj = l.cnpj
    LEFT JOIN expand_store_bus n ON n.cnpj = l.cnpj AND n.bu = l.bu
)
SELECT
    bu, ano, mes_num, edition_date,
    sum(if(was_in, faturamento, 0))::DECIMAL(28, 2) AS faturamento_then,
    sum(if(is_in, faturamento, 0))::DECIMAL(28, 2) AS faturamento_now,
    sum(if(is_in AND NOT was_in, faturamento, 0))::DECIMAL(28, 2) AS gained,
    sum(if(was_in AND NOT is_in, faturamento, 0))::DECIMAL(28, 2) AS lost
FROM judged
WHERE was_in OR is_in
GROUP BY ALL
