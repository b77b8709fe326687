SELECT run_id,
  max(CASE WHEN object_name = 'BRONZE_EV_SOURCE_DOCUMENT' THEN row_count END) AS bronze_source_document_rows,
  max(CASE WHEN object_name = 'BRONZE_EV_RAW_ROWS' THEN row_count END) AS bronze_raw_rows,
  max(CASE WHEN object_name = 'SILVER_EV_CLEAN' THEN row_count END) AS silver_clean_rows,
  max(CASE WHEN object_name = 'SILVER_EV_REJECTS' THEN row_count END) AS silver_reject_rows,
  max(CASE WHEN object_name = 'FACT_EV_REGISTRATIONS' THEN row_count END) AS gold_fact_rows,
  max(CASE WHEN object_name = 'AGG_EV_BY_STATE_YEAR' THEN row_count END) AS gold_agg_state_year_rows,
  max(CASE WHEN object_name = 'AGG_EV_BY_MAKE' THEN row_count END) AS gold_agg_make_rows,
  max(CASE WHEN object_name = 'AGG_EV_TYPE_SUMMARY' THEN row_count END) AS gold_agg_type_rows
FROM layer_audit GROUP BY run_id
