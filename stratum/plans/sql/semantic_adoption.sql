SELECT state, model_year, total_ev_registrations,
  (((avg_electric_range * 1000000)::HUGEINT + 5000) // 10000)::DOUBLE / 100 AS average_electric_range_miles, (((avg_base_msrp * 1000000)::HUGEINT + 5000) // 10000)::DOUBLE / 100 AS average_base_msrp_usd
FROM adoption_summary
