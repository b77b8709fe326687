SELECT *, row_number() OVER (ORDER BY check_timestamp DESC NULLS FIRST, check_category ASC NULLS FIRST, check_name ASC NULLS FIRST,
  layer_name ASC NULLS FIRST, table_name ASC NULLS FIRST, check_result ASC NULLS FIRST, affected_row_count ASC NULLS FIRST,
  total_row_count ASC NULLS FIRST, check_details ASC NULLS FIRST) AS position
FROM dq_results
