SELECT * EXCLUDE (row_id) FROM kpi_targets_typed
