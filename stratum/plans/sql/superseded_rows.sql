-- Bronze rows dropped by Silver deduplication (each extra copy of a kept row included).
SELECT raw_row, row_index, source_file_name, ingestion_timestamp, load_id
FROM (SELECT *, nullif(trim(json_extract_string(raw_row, '$[8]'), ' '), '') AS v,
             try_cast(try_cast(nullif(trim(json_extract_string(raw_row, '$[13]'), ' '), '') AS DECIMAL(38,0)) AS BIGINT) AS y,
             upper(nullif(trim(json_extract_string(raw_row, '$[14]'), ' '), '')) AS mk,
             upper(nullif(trim(json_extract_string(raw_row, '$[15]'), ' '), '')) AS md,
             nullif(trim(json_extract_string(raw_row, '$[21]'), ' '), '') AS id
      FROM ev_bronze_rows)
QUALIFY row_number() OVER (
  PARTITION BY coalesce(id, v || '-' || coalesce(CAST(y AS VARCHAR), 'UNKNOWN') || '-' || coalesce(mk, 'UNKNOWN') || '-' || coalesce(md, 'UNKNOWN'))
  ORDER BY ingestion_timestamp DESC, row_index DESC, source_file_name DESC, load_id DESC, raw_row DESC) > 1
