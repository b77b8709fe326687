-- One row per vehicle key: latest load, then highest row index, then greatest file name.
SELECT vin_1_10, county, city, state, postal_code, model_year, make, model, electric_vehicle_type, cafv_eligibility,
       CASE WHEN electric_range >= 0 THEN electric_range END AS electric_range,
       CASE WHEN base_msrp >= 0 THEN base_msrp END AS base_msrp,
       legislative_district, dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020,
       source_row_index, source_file_name, ingestion_timestamp, load_id, silver_created_at
FROM typed_rows
QUALIFY row_number() OVER (
  PARTITION BY coalesce(dol_vehicle_id, vin_1_10 || '-' || coalesce(CAST(model_year AS VARCHAR), 'UNKNOWN') || '-'
                        || coalesce(make, 'UNKNOWN') || '-' || coalesce(model, 'UNKNOWN'))
  ORDER BY ingestion_timestamp DESC, source_row_index DESC, source_file_name DESC, load_id DESC, raw_row DESC) = 1
