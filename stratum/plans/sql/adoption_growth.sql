-- Per state and month: vehicles first named in that month by any Bronze row, and the running total.
SELECT f.state, CAST(date_trunc('month', n.first_named) AS DATE) AS month, count(*) AS new_registrations,
  CAST(sum(count(*)) OVER (PARTITION BY f.state ORDER BY CAST(date_trunc('month', n.first_named) AS DATE)) AS BIGINT) AS total_registrations
FROM silver f
JOIN (SELECT dol_vehicle_id, min(ingestion_timestamp) AS first_named FROM typed_rows GROUP BY dol_vehicle_id) n USING (dol_vehicle_id)
WHERE f.make IS NOT NULL AND f.model IS NOT NULL AND f.model_year IS NOT NULL AND f.state IS NOT NULL
GROUP BY f.state, CAST(date_trunc('month', n.first_named) AS DATE)
