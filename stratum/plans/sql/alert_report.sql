SELECT alert_timestamp, alert_name, fail_count, alert_message,
  row_number() OVER (ORDER BY alert_timestamp DESC NULLS FIRST, alert_name ASC NULLS FIRST, fail_count ASC NULLS FIRST,
  alert_message ASC NULLS FIRST) AS position
FROM dq_alerts
