SELECT bu, arg_min(valor_minimo, row_id) AS meta_positivada
FROM bu_thresholds_typed
WHERE bu IS NOT NULL
GROUP BY bu
