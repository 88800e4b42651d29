SELECT *, unnest(['VENDA', 'FATURAMENTO']) AS tipo_vlr FROM bu_months
