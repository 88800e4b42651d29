WITH sold AS (
    SELECT
        unnest(['cnpj', 'ean_regular']) AS key_kind, unnest([cnpj, ean_regular]) AS key, faturamento
    FROM sales_lines
),
recorded AS (
    SELECT 'cnpj' AS key_kind, cnpj AS key, row_id FROM store_registry_typed
    UNION ALL
    SELECT 'ean_regular', ean_regular, row_id FROM product_catalog_typed
),
cleaned AS (
    SELECT *, translate(regexp_replace(@strip(key), '\.0$', ''), './-', '') AS bare
    FROM (SELECT key_kind, key FROM sold UNION SELECT key_kind, key FROM recorded)
),
forms AS (
    SELECT key_kind, key, if(key_kind = 'cnpj', @tax_id(bare), @barcode(bare)) AS form
    FROM cleaned
    WHERE @digits(bare)
),
matches AS (
    SELECT key_kind, form, arg_min(key, row_id) AS matched_key
    FROM recorded
    JOIN forms USING (key_kind, key)
    GROUP BY ALL
)
SELECT
    key_kind, key AS sales_key, matched_key,
    count(*) AS line_count,
    sum(faturamento)::DECIMAL(28, 2) AS faturamento
FROM (SELECT * FROM sold ANTI JOIN recorded USING (key_kind, key))
JOIN forms USING (key_kind, key)
JOIN matches USING (key_kind, form)
GROUP BY ALL
