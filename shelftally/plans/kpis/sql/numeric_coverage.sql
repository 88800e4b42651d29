WITH monthly AS (
    SELECT bu, ano, mes_num, tipo_vlr, count(*) AS stores
    FROM consolidate_store_bu
    WHERE tipo = 'NUMERICA' AND positivado = 1
    GROUP BY ALL
),
rolling AS (
    SELECT bu, ano, mes_num, tipo_vlr, count(*) AS stores
    FROM rolling_bimester
    WHERE positivado = 1
    GROUP BY ALL
),
enrolled AS (
    SELECT bu, count(*) AS stores FROM expand_store_bus WHERE tipo = 'NUMERICA' GROUP BY bu
)
SELECT
    bu, ano, mes_num, tipo_vlr,
    coalesce(monthly.stores, 0) AS activated_month,
    coalesce(rolling.stores, 0) AS activated_bimester,
    coalesce(enrolled.stores, 0) AS enrolled_stores
FROM bu_month_values
LEFT JOIN monthly USING (bu, ano, mes_num, tipo_vlr)
LEFT JOIN rolling USING (bu, ano, mes_num, tipo_vlr)
LEFT JOIN enrolled USING (bu)
