-- Per source table: latest timestamp, its age in hours at the evaluation time, and whether it is over a day old.
SELECT source_name, latest_timestamp,
  round((epoch_us(TIMESTAMP '2025-01-08 00:00:00') - epoch_us(latest_timestamp)) / 3600000000.0, 2) AS age_hours,
  coalesce((epoch_us(TIMESTAMP '2025-01-08 00:00:00') - epoch_us(latest_timestamp)) / 3600000000.0 > 24, true) AS is_stale
FROM (
  SELECT 'ev_bronze_rows' AS source_name, max(ingestion_timestamp) AS latest_timestamp FROM ev_bronze_rows
  UNION ALL SELECT 'ev_landed_docs' AS source_name, max(modified_at) AS latest_timestamp FROM ev_landed_docs
  UNION ALL SELECT 'dq_results' AS source_name, max(check_timestamp) AS latest_timestamp FROM dq_results
  UNION ALL SELECT 'run_audit' AS source_name, max(run_timestamp) AS latest_timestamp FROM run_audit
  UNION ALL SELECT 'layer_audit' AS source_name, max(audit_timestamp) AS latest_timestamp FROM layer_audit
  UNION ALL SELECT 'task_heartbeats' AS source_name, max(task_timestamp) AS latest_timestamp FROM task_heartbeats
  UNION ALL SELECT 'dq_alerts' AS source_name, max(alert_timestamp) AS latest_timestamp FROM dq_alerts
)
