SELECT
    bu, ano, mes_num,
    count(category) AS activated_categories,
    count(DISTINCT cnpj) AS store_count
FROM bu_months
LEFT JOIN activated_store_categories USING (bu, period)
GROUP BY ALL
