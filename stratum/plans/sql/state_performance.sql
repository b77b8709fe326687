SELECT l.state, count(*) AS total_ev_registrations, count(DISTINCT l.city) AS distinct_cities,
  count(DISTINCT l.county) AS distinct_counties,
  CAST((2 * sum(f.electric_range)::HUGEINT * 1000000 + count(f.electric_range)) // (2 * count(f.electric_range)) AS DECIMAL(38,0)) / 1000000.0 AS avg_electric_range,
  CAST((2 * sum(f.base_msrp)::HUGEINT * 1000000 + count(f.base_msrp)) // (2 * count(f.base_msrp)) AS DECIMAL(38,0)) / 1000000.0 AS avg_base_msrp
FROM fact f JOIN dim_location l ON f.location_key = l.location_key GROUP BY l.state
