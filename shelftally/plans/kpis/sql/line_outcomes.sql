SELECT
    s.*, p.bu, r.tipo,
    CASE
        WHEN s.period IS NULL THEN 'bad_month'
        WHEN p.ean_regular IS NULL THEN 'unlisted_product'
        WHEN r.cnpj IS NULL THEN 'unregistered_store'
        WHEN e.cnpj IS NULL THEN 'bu_not_enrolled'
        ELSE 'programme'
    END AS outcome
FROM sales_lines s
LEFT JOIN first_products p ON p.ean_regular = s.ean_regular
LEFT JOIN first_stores r ON r.cnpj = s.cnpj
LEFT JOIN expand_store_bus e ON e.cnpj = s.cnpj AND e.bu = p.bu
