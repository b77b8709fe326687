SELECT city, count(*) AS ev_count FROM bronze_projection GROUP BY city
ORDER BY ev_count DESC, city ASC NULLS FIRST LIMIT 20
