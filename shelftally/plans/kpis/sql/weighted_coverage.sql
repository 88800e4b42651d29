WITH chains AS (
    SELECT
        bu, period, tipo_vlr, chain_id,
        sum(valor) > 0 AND sum(valor) >= coalesce(meta_positivada, 0) AS activated
    FROM programme_values
    LEFT JOIN first_threshold_per_bu USING (bu)
    WHERE tipo = 'PONDERADA'
    GROUP BY bu, period, tipo_vlr, chain_id, meta_positivada
)
SELECT
    bu, ano, mes_num, tipo_vlr,
    count(chain_id) AS buying_chains,
    count(chain_id) FILTER (activated) AS activated_chains
FROM bu_month_values
LEFT JOIN chains USING (bu, period, tipo_vlr)
GROUP BY ALL
