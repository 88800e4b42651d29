SELECT *, unnest(['VENDA', 'FATURAMENTO']) AS tipo_vlr, unnest([venda, faturamento]) AS valor
FROM programme_lines
