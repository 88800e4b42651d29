SELECT * FROM store_editions_typed
WHERE cnpj IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edition_date, cnpj ORDER BY row_id) = 1
