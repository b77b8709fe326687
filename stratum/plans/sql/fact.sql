-- Registration facts with hashed dimension keys.
SELECT dol_vehicle_id AS vehicle_registration_id,
  md5(coalesce(state, 'UNKNOWN') || '|' || coalesce(county, 'UNKNOWN') || '|' || coalesce(city, 'UNKNOWN') || '|' || coalesce(postal_code, 'UNKNOWN')) AS location_key,
  md5(coalesce(make, 'UNKNOWN') || '|' || coalesce(model, 'UNKNOWN') || '|' || coalesce(CAST(model_year AS VARCHAR), 'UNKNOWN')) AS make_model_key,
  md5(coalesce(electric_vehicle_type, 'UNKNOWN') || '|' || coalesce(cafv_eligibility, 'UNKNOWN')) AS ev_type_key,
  vin_1_10, legislative_district, electric_range, base_msrp, electric_utility, census_tract_2020,
  CAST(1 AS BIGINT) AS vehicle_count, source_file_name, source_row_index, ingestion_timestamp, load_id,
  TIMESTAMP '2025-01-08 00:00:00' AS gold_created_at
FROM silver
WHERE dol_vehicle_id IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL AND state IS NOT NULL
