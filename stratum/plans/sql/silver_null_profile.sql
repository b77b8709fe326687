SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS null_dol_vehicle_id,
  count(*) FILTER (WHERE make IS NULL) AS null_make,
  count(*) FILTER (WHERE model IS NULL) AS null_model,
  count(*) FILTER (WHERE model_year IS NULL) AS null_model_year,
  count(*) FILTER (WHERE state IS NULL) AS null_state
FROM silver
