-- The listed categories that each numeric store activates in the two months up to a period.
SELECT DISTINCT bu, m.period, cnpj, classificacao_pdv, @strip(ppa) AS category
FROM programme_lines l
JOIN programme_months m ON l.period BETWEEN m.period - 1 AND m.period
WHERE tipo = 'NUMERICA' AND @strip(l.ppa) IN (SELECT @strip(n.ppa) FROM numeric_categories n)
GROUP BY bu, m.period, cnpj, classificacao_pdv, ppa, ean_regular
HAVING sum(quantidade) >= 3
