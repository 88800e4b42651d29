WITH products AS (
    SELECT p.*, t.meta_positivada FROM product_base p LEFT JOIN first_threshold_per_bu t USING (bu)
),
with_products AS (
    SELECT
        p.* EXCLUDE (ean_regular),
        s.* EXCLUDE (ean_regular),
        coalesce(p.ean_regular, s.ean_regular) AS ean_regular,
        if(p.bu IS NOT NULL, 'SIM', 'NAO') AS possui_ppa_cadastrada_vd,
        if(s.vlr_venda IS NOT NULL, 'SIM', 'NAO') AS ppa_com_venda_bu
    FROM products p
    FULL JOIN sellout_lines_typed s ON p.ean_regular IS NOT DISTINCT FROM s.ean_regular
)
SELECT
    row_number() OVER (
        ORDER BY coalesce(w.cnpj, r.cnpj) NULLS LAST, w.ean_regular NULLS LAST,
            w.row_id NULLS LAST, w.line_id NULLS LAST, r.row_id NULLS LAST
    ) AS id,
    possui_ppa_cadastrada_vd,
    ppa_com_venda_bu,
    if(cnpj_rede IS NULL, 'SIM', 'NAO') AS cnpj_fora_da_base_de_lojas,
    if(vlr_venda IS NULL, 'SIM', 'NAO') AS cnpj_sem_venda,
    bu, ppa, ean_regular, sortimento, numerica, meta_positivada,
    ano, mes, mes_num, coalesce(w.cnpj, r.cnpj) AS cnpj, codigo,
    vlr_venda AS venda, vlr_faturamento AS faturamento, quantidade,
    codigo_rca, nome_rca, codigo_supervisor, nome_supervisor,
    hc, fr, bpc, cnpj_rede, tipo, classificacao_pdv, grupo
FROM with_products w
FULL JOIN store_registry_typed r ON w.cnpj IS NOT DISTINCT FROM r.cnpj
