-- Thirteen raw positions, text untouched; numbers read leniently (negatives stay).
SELECT json_extract_string(raw_row, '$[8]') AS vin_1_10, json_extract_string(raw_row, '$[9]') AS county,
  json_extract_string(raw_row, '$[10]') AS city, json_extract_string(raw_row, '$[11]') AS state,
  json_extract_string(raw_row, '$[12]') AS postal_code,
  try_cast(try_cast(json_extract_string(raw_row, '$[13]') AS DECIMAL(38,0)) AS BIGINT) AS model_year,
  json_extract_string(raw_row, '$[14]') AS make, json_extract_string(raw_row, '$[15]') AS model,
  json_extract_string(raw_row, '$[16]') AS ev_type, json_extract_string(raw_row, '$[17]') AS cafv_eligibility,
  try_cast(try_cast(json_extract_string(raw_row, '$[18]') AS DECIMAL(38,0)) AS BIGINT) AS electric_range,
  try_cast(try_cast(json_extract_string(raw_row, '$[19]') AS DECIMAL(38,0)) AS BIGINT) AS base_msrp,
  json_extract_string(raw_row, '$[21]') AS dol_vehicle_id, row_index, source_file_name
FROM ev_bronze_rows
