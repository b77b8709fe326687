SELECT 'BRONZE_EV_SOURCE_DOCUMENT' AS object_name, count(*) FILTER (WHERE json_valid(document)) AS row_count FROM ev_landed_docs
UNION ALL SELECT 'BRONZE_EV_RAW_ROWS', count(*) FROM ev_bronze_rows
UNION ALL SELECT 'SILVER_EV_CLEAN', count(*) FROM silver
UNION ALL SELECT 'SILVER_EV_REJECTS', count(*) FROM reject_rows
UNION ALL SELECT 'DIM_LOCATION', count(*) FROM dim_location
UNION ALL SELECT 'DIM_MAKE_MODEL', count(*) FROM dim_make_model
UNION ALL SELECT 'DIM_EV_TYPE', count(*) FROM dim_ev_type
UNION ALL SELECT 'FACT_EV_REGISTRATIONS', count(*) FROM fact
