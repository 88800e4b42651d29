SELECT
    *,
    dense_rank() OVER (
        PARTITION BY cnpj, ano, mes_num ORDER BY received_at DESC, source_file DESC
    ) AS age
FROM (SELECT DISTINCT * FROM sellout_resends_typed)
WHERE cnpj IS NOT NULL AND ano BETWEEN 1000 AND 9999 AND mes_num BETWEEN 1 AND 12
