WITH buyers AS (
    SELECT *, unnest(['chain', 'store']) AS counting_unit, unnest([chain_id, cnpj]) AS buyer
    FROM programme_values
    WHERE tipo = 'PONDERADA'
),
totals AS (
    SELECT bu, ano, mes_num, tipo_vlr, counting_unit, buyer, sum(valor) AS valor
    FROM buyers
    GROUP BY ALL
),
variants AS (
    SELECT
        *,
        coalesce(meta_positivada, 0)::DECIMAL(30, 0) AS minimum,
        unnest([0, 50, 100, 150, 200])::BIGINT AS minimum_pct
    FROM totals
    LEFT JOIN first_threshold_per_bu USING (bu)
)
SELECT
    bu, ano, mes_num, tipo_vlr, counting_unit, minimum_pct,
    count(*) FILTER (valor > 0 AND valor * 100 >= minimum * minimum_pct) AS at_least,
    count(*) FILTER (valor > 0 AND valor * 100 > minimum * minimum_pct) AS strictly_above
FROM variants
GROUP BY ALL
