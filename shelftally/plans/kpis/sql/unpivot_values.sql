SELECT line_id, tipo_vlr, cnpj, bu, ano, mes_num, valor FROM programme_values
