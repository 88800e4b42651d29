SELECT
    *,
    count(*) OVER stratum AS stratum_rows,
    count(*) OVER stratum / least(count(*) OVER stratum, 50) AS sample_weight
FROM reconciliation_detail
WINDOW stratum AS (
    PARTITION BY
        possui_ppa_cadastrada_vd, ppa_com_venda_bu, cnpj_fora_da_base_de_lojas, cnpj_sem_venda
)
QUALIFY row_number() OVER (stratum ORDER BY sha256(id::VARCHAR)) <= 50
