SELECT *, coalesce(cnpj_rede, cnpj) AS chain_id FROM store_registry_typed
WHERE cnpj IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY row_id) = 1
