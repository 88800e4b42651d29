WITH calendar AS (
    SELECT edition_date, lead(edition_date) OVER (ORDER BY edition_date) AS next_date
    FROM (SELECT DISTINCT edition_date FROM store_editions)
),
listings AS (
    SELECT *, row(cnpj_rede, hc, fr, bpc, tipo, classificacao_pdv) AS state
    FROM edition_listings
    JOIN calendar USING (edition_date)
),
versions AS (
    SELECT
        l.*,
        count(*) FILTER (b.cnpj IS NULL) OVER (PARTITION BY l.cnpj ORDER BY l.edition_date)
            AS version_no
    FROM listings l
    LEFT JOIN listings b
        ON b.cnpj = l.cnpj AND b.next_date = l.edition_date AND b.state IS NOT DISTINCT FROM l.state
)
SELECT
    cnpj,
    min(edition_date) AS valid_from,
    last(next_date ORDER BY edition_date) AS valid_to,
    version_no, cnpj_rede, hc, fr, bpc, tipo, classificacao_pdv
FROM versions
GROUP BY ALL
