-- Per load and file: every Bronze row is superseded or kept in Silver; every Silver row is rejected or a fact.
SELECT b.source_file_name, b.load_id, b.ingestion_timestamp, b.bronze_rows,
  b.bronze_rows - coalesce(s.silver_rows, 0) AS superseded_rows,
  coalesce(s.silver_rows, 0) AS silver_rows, coalesce(s.rejected_rows, 0) AS rejected_rows,
  coalesce(s.fact_rows, 0) AS fact_rows
FROM (SELECT source_file_name, load_id, count(*) AS bronze_rows, max(ingestion_timestamp) AS ingestion_timestamp
      FROM ev_bronze_rows GROUP BY source_file_name, load_id) b
LEFT JOIN (
  SELECT source_file_name, load_id, count(*) AS silver_rows,
    count(*) FILTER (WHERE dol_vehicle_id IS NULL OR make IS NULL OR model IS NULL OR model_year IS NULL OR state IS NULL
                     OR electric_range < 0 OR base_msrp < 0) AS rejected_rows,
    count(*) FILTER (WHERE dol_vehicle_id IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
                     AND state IS NOT NULL) AS fact_rows
  FROM silver GROUP BY source_file_name, load_id) s
ON b.source_file_name = s.source_file_name AND b.load_id = s.load_id
