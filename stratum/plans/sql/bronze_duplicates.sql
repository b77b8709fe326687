SELECT dol_vehicle_id, count(*) AS duplicates FROM bronze_projection GROUP BY dol_vehicle_id HAVING count(*) > 1
