SELECT TIMESTAMP '2025-01-01 00:00:00' AS alert_timestamp, 'ALERT_DQ_FAILURES' AS alert_name, count(*) AS fail_count,
  'New failing DQ checks detected in the last 15 minutes' AS alert_message
FROM dq_results WHERE check_result = 'FAIL' AND check_timestamp >= TIMESTAMP '2024-12-31 23:45:00'
HAVING count(*) > 0
