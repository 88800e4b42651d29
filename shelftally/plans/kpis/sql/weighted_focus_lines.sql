-- The weighted programme lines that count as a focus item.
WITH focus AS (
    SELECT @strip(ean_regular) AS regular, @strip(outros_eans_validos) AS alternate
    FROM focus_products_typed
),
barcodes AS (SELECT ean_regular, @strip(ean_regular) AS barcode FROM first_products),
items AS (
    SELECT
        ean_regular,
        CASE
            WHEN barcode IN (SELECT regular FROM focus) THEN barcode
            WHEN barcode IN (SELECT alternate FROM focus)
                THEN coalesce((SELECT min(regular) FROM focus WHERE alternate = barcode), barcode)
        END AS item
    FROM barcodes
)
SELECT * FROM programme_lines JOIN items USING (ean_regular)
WHERE tipo = 'PONDERADA' AND item IS NOT NULL
