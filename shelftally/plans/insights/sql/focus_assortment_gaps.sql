WITH items AS (
    SELECT ean_regular, bu FROM first_products
    WHERE ean_regular IN (SELECT @strip(f.ean_regular) FROM focus_products_typed f)
),
bought AS (
    SELECT chain_id, bu, item AS ean_regular, sum(quantidade) AS units
    FROM weighted_focus_lines
    WHERE period = (SELECT max(period) FROM programme_lines)
    GROUP BY chain_id, bu, item
)
SELECT
    chain_id, ean_regular, bu,
    coalesce(units, 0)::BIGINT AS quantidade,
    3 - quantidade AS units_missing
FROM (SELECT DISTINCT chain_id, bu FROM expand_store_bus WHERE tipo = 'PONDERADA')
JOIN items USING (bu)
LEFT JOIN bought USING (chain_id, bu, ean_regular)
WHERE coalesce(units, 0) < 3
