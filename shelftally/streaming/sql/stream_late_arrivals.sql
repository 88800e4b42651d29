WITH lines AS (
    SELECT *, received_at >= make_date((period + 1) // 12, (period + 1) % 12 + 1, 11) AS late
    FROM sales_lines
)
SELECT
    date_trunc('week', received_at)::DATE AS week_start,
    count(*) AS line_count,
    count(*) FILTER (period IS NULL) AS undated_lines,
    count(*) FILTER (late) AS late_lines,
    sum(if(late, faturamento, 0))::DECIMAL(28, 2) AS late_faturamento
FROM lines
GROUP BY ALL
