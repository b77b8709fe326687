SELECT raw_row, row_index, source_file_name, ingestion_timestamp, load_id,
  CAST(row_number() OVER (ORDER BY source_file_name, row_index, ingestion_timestamp, load_id, raw_row) AS INTEGER) AS position
FROM ev_bronze_rows ORDER BY position LIMIT 20
