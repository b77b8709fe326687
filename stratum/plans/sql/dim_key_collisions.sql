SELECT 'location' AS dimension, location_key AS key_value, count(*) AS dimension_rows FROM dim_location GROUP BY location_key HAVING count(*) > 1
UNION ALL
SELECT 'make_model', make_model_key, count(*) FROM dim_make_model GROUP BY make_model_key HAVING count(*) > 1
UNION ALL
SELECT 'ev_type', ev_type_key, count(*) FROM dim_ev_type GROUP BY ev_type_key HAVING count(*) > 1
