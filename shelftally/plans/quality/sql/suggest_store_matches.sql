WITH buyers AS (
    SELECT cnpj, count(*) AS line_count
    FROM sales_lines
    ANTI JOIN store_registry_typed USING (cnpj)
    WHERE regexp_full_match(cnpj, '\d{14}')
    GROUP BY cnpj
),
candidates AS (
    SELECT cnpj AS candidate_cnpj FROM first_stores WHERE regexp_full_match(cnpj, '\d{14}')
),
-- One slip leaves either the first six or the last six digits as they were.
compared AS (
    SELECT *, [i FOR i IN range(1, 15) IF cnpj[i] != candidate_cnpj[i]] AS places
    FROM buyers
    JOIN candidates ON cnpj[:6] = candidate_cnpj[:6] OR cnpj[9:] = candidate_cnpj[9:]
)
SELECT
    cnpj, candidate_cnpj,
    if(len(places) = 1, 'replaced', 'swapped') AS slip,
    places[1] AS slip_position,
    line_count,
    count(*) OVER (PARTITION BY cnpj) AS candidate_count
FROM compared
WHERE len(places) = 1 OR (
    places = [places[1], places[1] + 1]
    AND cnpj[places[1]] = candidate_cnpj[places[2]]
    AND cnpj[places[2]] = candidate_cnpj[places[1]]
)
