WITH chains AS (
    SELECT bu, ano, chain_id, sum(faturamento)::DECIMAL(28, 2) AS faturamento
    FROM programme_lines
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS rank_no,
        sum(faturamento) OVER ranking AS cumulative,
        sum(faturamento) OVER (PARTITION BY bu, ano) AS whole
    FROM chains
    WHERE faturamento > 0
    WINDOW ranking AS (PARTITION BY bu, ano ORDER BY faturamento DESC, chain_id)
)
SELECT
    * EXCLUDE (cumulative, whole),
    cumulative::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN (cumulative - faturamento) * 100 < whole * 80 THEN 'A'
        WHEN (cumulative - faturamento) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
