WITH activated AS (
    SELECT bu, period, chain_id, item FROM weighted_focus_lines
    GROUP BY ALL
    HAVING sum(quantidade) >= 3
)
SELECT bu, ano, mes_num, count(item) AS activated_items, count(DISTINCT chain_id) AS chain_count
FROM bu_months
LEFT JOIN activated USING (bu, period)
GROUP BY ALL
