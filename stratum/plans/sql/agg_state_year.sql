SELECT state, model_year, count(*) AS total_ev_registrations,
  CAST((2 * sum(electric_range)::HUGEINT * 1000000 + count(electric_range)) // (2 * count(electric_range)) AS DECIMAL(38,0)) / 1000000.0 AS avg_electric_range,
  CAST((2 * sum(base_msrp)::HUGEINT * 1000000 + count(base_msrp)) // (2 * count(base_msrp)) AS DECIMAL(38,0)) / 1000000.0 AS avg_base_msrp,
  TIMESTAMP '2025-01-08 00:00:00' AS gold_created_at
FROM registration_star GROUP BY state, model_year
