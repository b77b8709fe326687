SELECT m.make, count(*) AS total_ev_registrations,
  CAST((2 * sum(f.electric_range)::HUGEINT * 1000000 + count(f.electric_range)) // (2 * count(f.electric_range)) AS DECIMAL(38,0)) / 1000000.0 AS avg_electric_range,
  CAST((2 * sum(f.base_msrp)::HUGEINT * 1000000 + count(f.base_msrp)) // (2 * count(f.base_msrp)) AS DECIMAL(38,0)) / 1000000.0 AS avg_base_msrp,
  TIMESTAMP '2025-01-08 00:00:00' AS gold_created_at
FROM fact f JOIN dim_make_model m ON f.make_model_key = m.make_model_key GROUP BY m.make
