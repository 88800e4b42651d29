WITH grid AS (
    SELECT *, unnest((SELECT list(period) FROM programme_months)) AS period
    FROM (SELECT DISTINCT bu, ppa FROM programme_lines)
),
months AS (
    SELECT g.bu, g.ppa, g.period, coalesce(sum(faturamento), 0)::DECIMAL(28, 2) AS faturamento
    FROM grid g
    LEFT JOIN programme_lines l
        ON l.bu = g.bu AND l.ppa IS NOT DISTINCT FROM g.ppa AND l.period = g.period
    GROUP BY ALL
),
compared AS (
    SELECT
        bu, ppa, period // 12 AS ano, period % 12 + 1 AS mes_num, faturamento,
        lag(faturamento, 1) OVER series AS previous_month,
        lag(faturamento, 12) OVER series AS previous_year
    FROM months
    WINDOW series AS (PARTITION BY bu, ppa ORDER BY period)
)
SELECT
    *,
    if(previous_month > 0, (faturamento - previous_month)::DOUBLE / previous_month::DOUBLE, NULL)
        AS growth_month,
    if(previous_year > 0, (faturamento - previous_year)::DOUBLE / previous_year::DOUBLE, NULL)
        AS growth_year
FROM compared
