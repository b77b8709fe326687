SELECT a.run_id, layer_name, object_name, row_count, audit_timestamp, audit_notes,
  row_number() OVER (ORDER BY CASE layer_name WHEN 'BRONZE' THEN 1 WHEN 'SILVER' THEN 2 WHEN 'GOLD' THEN 3 ELSE 4 END,
    object_name ASC NULLS FIRST, audit_timestamp ASC NULLS FIRST, row_count ASC NULLS FIRST, audit_notes ASC NULLS FIRST,
    layer_name ASC NULLS FIRST) AS position
FROM layer_audit a JOIN latest_run r ON a.run_id = r.run_id
