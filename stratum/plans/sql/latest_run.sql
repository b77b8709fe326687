SELECT arg_max(run_id, (run_timestamp, run_id)) AS run_id FROM run_audit
