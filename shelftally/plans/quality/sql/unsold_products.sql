WITH products AS (
    SELECT
        ean_regular, bu, ppa,
        max(period) AS last_period,
        (SELECT max(period) FROM sales_lines) - max(period) AS months_idle
    FROM first_products
    LEFT JOIN sales_lines USING (ean_regular)
    GROUP BY ean_regular, bu, ppa
)
SELECT
    ean_regular, bu, ppa,
    if(last_period IS NULL, 'never_sold', 'stopped') AS status,
    @month_label(last_period) AS last_month,
    months_idle
FROM products
WHERE last_period IS NULL OR months_idle > 1
