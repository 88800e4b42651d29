WITH raw AS (
    SELECT
        line_id,
        @read_money(vlr_venda) IS NULL
            OR @read_money(vlr_faturamento) IS NULL
            OR @read_int(quantidade) IS NULL AS bad_number,
        line_id > min(line_id) OVER (
            PARTITION BY source_file, ano, mes, mes_num, cnpj, codigo, ean_regular, vlr_venda,
                vlr_faturamento, quantidade, codigo_rca, nome_rca,
                codigo_supervisor, nome_supervisor
        ) AS repeated
    FROM sellout_lines
),
judged AS (
    SELECT
        line_id,
        unnest([
            if(period IS NULL, 'bad_month', NULL),
            if(regexp_full_match(cnpj, '\d{14}'), NULL, 'bad_cnpj'),
            if(regexp_full_match(ean_regular, '\d{1,14}'), NULL, 'bad_barcode'),
            if(bad_number, 'bad_number', NULL),
            if(repeated, 'repeated', NULL)
        ]) AS reason,
        source_file
    FROM sales_lines
    JOIN raw USING (line_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
