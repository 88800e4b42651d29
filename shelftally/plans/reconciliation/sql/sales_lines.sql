-- The typed sales with exact values and the month as one number, null if it is not valid.
SELECT
    *,
    vlr_venda::DECIMAL(18, 2) AS venda,
    vlr_faturamento::DECIMAL(18, 2) AS faturamento,
    CASE
        WHEN ano BETWEEN 1000 AND 9999 AND mes_num BETWEEN 1 AND 12 THEN ano * 12 + mes_num - 1
    END AS period
FROM sellout_lines_typed
