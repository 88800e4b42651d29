WITH stores AS (
    SELECT
        m.bu, m.ano, m.mes_num, a.cnpj,
        bool_or(a.period = m.period) AS this_month,
        bool_or(a.period = m.period - 1) AS month_before,
        bool_or(a.period < m.period) AS earlier
    FROM bu_months m
    LEFT JOIN activated_store_months a ON a.bu = m.bu AND a.period <= m.period
    GROUP BY ALL
)
SELECT
    bu, ano, mes_num,
    count(*) FILTER (this_month) AS active_stores,
    count(*) FILTER (this_month AND NOT earlier) AS new_stores,
    count(*) FILTER (this_month AND month_before) AS kept_stores,
    count(*) FILTER (this_month AND earlier AND NOT month_before) AS returned_stores,
    count(*) FILTER (month_before AND NOT this_month) AS lost_stores
FROM stores
GROUP BY ALL
