-- The nine quality rules on typed rows before negatives are nulled and duplicates removed.
SELECT TIMESTAMP '2025-01-08 00:00:00' AS check_timestamp, 'SILVER' AS layer_name, 'SILVER_EV_CLEAN' AS table_name,
  check_name, check_category, CASE WHEN affected = 0 THEN 'PASS' ELSE 'FAIL' END AS check_result,
  CAST(affected AS BIGINT) AS affected_row_count, CAST(total AS BIGINT) AS total_row_count
FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS a1, count(*) FILTER (WHERE make IS NULL) AS a2,
    count(*) FILTER (WHERE model IS NULL) AS a3, count(*) FILTER (WHERE model_year IS NULL) AS a4,
    count(*) FILTER (WHERE state IS NULL) AS a5, count(*) FILTER (WHERE electric_range < 0) AS a6,
    count(*) FILTER (WHERE base_msrp < 0) AS a7,
    count(*) FILTER (WHERE model_year < 1990 OR model_year > 2026) AS a8,
    (SELECT count(*) FROM (SELECT dol_vehicle_id FROM typed_rows WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id HAVING count(*) > 1)) AS a9
  FROM typed_rows) c,
LATERAL (VALUES
  ('Null DOL Vehicle ID check', 'COMPLETENESS', a1), ('Null make check', 'COMPLETENESS', a2),
  ('Null model check', 'COMPLETENESS', a3), ('Null model year check', 'COMPLETENESS', a4),
  ('Null state check', 'COMPLETENESS', a5), ('Negative electric range check', 'VALIDITY', a6),
  ('Negative base MSRP check', 'VALIDITY', a7), ('Model year range check', 'VALIDITY', a8),
  ('DOL Vehicle ID uniqueness check', 'UNIQUENESS', a9)) v(check_name, check_category, affected)
