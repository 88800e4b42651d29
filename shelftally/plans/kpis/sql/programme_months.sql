-- Every month from the first to the last with a programme line.
SELECT period, period // 12 AS ano, period % 12 + 1 AS mes_num
FROM (SELECT unnest(generate_series(min(period), max(period))) AS period FROM programme_lines)
