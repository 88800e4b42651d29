SELECT
    cnpj, cnpj_rede, hc, fr, bpc, tipo, classificacao_pdv, grupo,
    edition_date IS NULL AS listed,
    min(edition_date) OVER store AS first_edition,
    count(*) OVER store AS edition_count
FROM (SELECT * FROM edition_listings UNION ALL BY NAME SELECT * FROM first_stores)
WINDOW store AS (PARTITION BY cnpj)
QUALIFY row_number() OVER (store ORDER BY edition_date DESC NULLS FIRST) = 1
