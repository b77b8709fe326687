-- Rows whose raw array is too short to hold each position (an unparseable row holds none).
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE n <= 14) AS null_make, count(*) FILTER (WHERE n <= 15) AS null_model,
  count(*) FILTER (WHERE n <= 13) AS null_model_year, count(*) FILTER (WHERE n <= 11) AS null_state,
  count(*) FILTER (WHERE n <= 10) AS null_city, count(*) FILTER (WHERE n <= 18) AS null_electric_range,
  count(*) FILTER (WHERE n <= 19) AS null_base_msrp
FROM (SELECT coalesce(CASE WHEN json_valid(raw_row) AND json_type(raw_row) = 'ARRAY' THEN json_array_length(raw_row) END, 0) AS n
      FROM ev_bronze_rows)
