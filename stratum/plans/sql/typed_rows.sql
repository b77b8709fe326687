-- Every Bronze row cleaned and typed by the Silver rules (negatives kept), before deduplication.
SELECT
  nullif(trim(json_extract_string(raw_row, '$[8]'), ' '), '') AS vin_1_10,
  nullif(trim(json_extract_string(raw_row, '$[9]'), ' '), '') AS county,
  nullif(trim(json_extract_string(raw_row, '$[10]'), ' '), '') AS city,
  upper(nullif(trim(json_extract_string(raw_row, '$[11]'), ' '), '')) AS state,
  nullif(trim(json_extract_string(raw_row, '$[12]'), ' '), '') AS postal_code,
  try_cast(try_cast(nullif(trim(json_extract_string(raw_row, '$[13]'), ' '), '') AS DECIMAL(38,0)) AS BIGINT) AS model_year,
  upper(nullif(trim(json_extract_string(raw_row, '$[14]'), ' '), '')) AS make,
  upper(nullif(trim(json_extract_string(raw_row, '$[15]'), ' '), '')) AS model,
  nullif(trim(json_extract_string(raw_row, '$[16]'), ' '), '') AS electric_vehicle_type,
  nullif(trim(json_extract_string(raw_row, '$[17]'), ' '), '') AS cafv_eligibility,
  try_cast(try_cast(nullif(trim(json_extract_string(raw_row, '$[18]'), ' '), '') AS DECIMAL(38,0)) AS BIGINT) AS electric_range,
  try_cast(try_cast(nullif(trim(json_extract_string(raw_row, '$[19]'), ' '), '') AS DECIMAL(38,0)) AS BIGINT) AS base_msrp,
  try_cast(try_cast(nullif(trim(json_extract_string(raw_row, '$[20]'), ' '), '') AS DECIMAL(38,0)) AS BIGINT) AS legislative_district,
  nullif(trim(json_extract_string(raw_row, '$[21]'), ' '), '') AS dol_vehicle_id,
  nullif(trim(json_extract_string(raw_row, '$[22]'), ' '), '') AS vehicle_location,
  nullif(trim(json_extract_string(raw_row, '$[23]'), ' '), '') AS electric_utility,
  nullif(trim(json_extract_string(raw_row, '$[24]'), ' '), '') AS census_tract_2020,
  row_index AS source_row_index,
  source_file_name,
  ingestion_timestamp,
  load_id,
  TIMESTAMP '2025-01-08 00:00:00' AS silver_created_at,
  raw_row
FROM ev_bronze_rows
