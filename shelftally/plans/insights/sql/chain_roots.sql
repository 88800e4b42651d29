WITH RECURSIVE walks AS (
    SELECT cnpj, [cnpj] AS path FROM first_stores
    UNION ALL
    SELECT w.cnpj, list_append(path, s.cnpj_rede)
    FROM walks w
    JOIN first_stores s ON s.cnpj = path[-1]
    WHERE s.cnpj_rede IS NOT NULL AND NOT list_contains(path, s.cnpj_rede)
),
-- A walk stops at a root, or just before it would return to an id that it has passed.
roots AS (
    SELECT
        w.cnpj, path,
        if(s.cnpj_rede IS NULL, path[-1], list_min(path[list_position(path, s.cnpj_rede):]))
            AS root_id
    FROM (SELECT cnpj, arg_max(path, len(path)) AS path FROM walks GROUP BY cnpj) w
    LEFT JOIN first_stores s ON s.cnpj = path[-1]
),
revenue AS (SELECT cnpj, sum(faturamento) AS amount FROM sales_lines GROUP BY cnpj)
SELECT
    cnpj, root_id,
    (list_position(path, root_id) - 1)::BIGINT AS depth,
    count(*) OVER owner AS group_stores,
    coalesce(sum(amount) OVER owner, 0)::DECIMAL(28, 2) AS group_faturamento
FROM roots
LEFT JOIN revenue USING (cnpj)
WINDOW owner AS (PARTITION BY root_id)
