SELECT min(electric_range) AS min_range, max(electric_range) AS max_range, avg(electric_range) AS avg_range FROM bronze_projection
