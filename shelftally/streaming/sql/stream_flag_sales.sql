SELECT line_id, cnpj, ean_regular, bu, tipo, outcome, faturamento FROM line_outcomes
