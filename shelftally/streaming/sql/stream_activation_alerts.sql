WITH running AS (
    SELECT
        chain_id, bu, ano, mes_num, line_id, received_at,
        coalesce(meta_positivada, 0) AS minimum,
        sum(faturamento) OVER (chain_month ORDER BY received_at, line_id) AS so_far,
        sum(faturamento) OVER chain_month AS in_all
    FROM programme_lines
    JOIN (SELECT line_id, received_at FROM sellout_lines) USING (line_id)
    LEFT JOIN first_threshold_per_bu USING (bu)
    WHERE tipo = 'PONDERADA'
    WINDOW chain_month AS (PARTITION BY chain_id, bu, period)
)
SELECT
    chain_id, bu, ano, mes_num, line_id,
    so_far::DECIMAL(28, 2) AS valor_at_alert,
    in_all::DECIMAL(28, 2) AS valor_final,
    in_all > 0 AND in_all >= minimum AS still_active
FROM running
WHERE so_far > 0 AND so_far >= minimum
QUALIFY
    row_number() OVER (PARTITION BY chain_id, bu, ano, mes_num ORDER BY received_at, line_id) = 1
