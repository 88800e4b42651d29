SELECT cnpj, bu, chain_id, tipo, classificacao_pdv, grupo
FROM first_stores
JOIN business_units ON CASE bu WHEN 'HC' THEN hc WHEN 'FR' THEN fr ELSE bpc END = 1
