SELECT dol_vehicle_id, count(*) AS record_count FROM silver GROUP BY dol_vehicle_id HAVING count(*) > 1
