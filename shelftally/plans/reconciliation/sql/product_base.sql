SELECT
    c.row_id, c.ean_regular, c.ppa, c.bu,
    EXISTS (
        SELECT 1 FROM focus_products_typed f
        WHERE @strip(c.ean_regular) IS NOT DISTINCT FROM @strip(f.ean_regular)
           OR @strip(c.ean_regular) IS NOT DISTINCT FROM @strip(f.outros_eans_validos)
    )::BIGINT AS sortimento,
    EXISTS (
        SELECT 1 FROM numeric_categories n WHERE @strip(c.ppa) IS NOT DISTINCT FROM @strip(n.ppa)
    )::BIGINT AS numerica
FROM product_catalog_typed c
