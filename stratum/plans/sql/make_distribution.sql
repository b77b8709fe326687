SELECT make, count(*) AS vehicle_count FROM bronze_projection GROUP BY make
ORDER BY vehicle_count DESC, make ASC NULLS FIRST LIMIT 20
