SELECT max(CASE WHEN object_name = 'BRONZE_EV_RAW_ROWS' THEN row_count END) AS bronze_raw_rows,
  max(CASE WHEN object_name = 'SILVER_EV_CLEAN' THEN row_count END) AS silver_clean_rows,
  max(CASE WHEN object_name = 'SILVER_EV_REJECTS' THEN row_count END) AS silver_reject_rows,
  max(CASE WHEN object_name = 'FACT_EV_REGISTRATIONS' THEN row_count END) AS gold_fact_rows
FROM layer_audit WHERE run_id = (SELECT run_id FROM latest_run)
