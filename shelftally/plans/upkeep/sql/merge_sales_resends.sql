SELECT 'original' AS origin, line_id AS source_id, * EXCLUDE (line_id, source_file, received_at)
FROM sellout_lines_typed
ANTI JOIN accepted_resends USING (cnpj, ano, mes_num)
UNION ALL
SELECT 'resend', resend_id, * EXCLUDE (resend_id, source_file, received_at, age)
FROM accepted_resends
WHERE age = 1
