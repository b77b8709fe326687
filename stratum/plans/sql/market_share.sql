-- Every make with its exact share of all registrations, rounded half up to 2 decimals.
SELECT make, total_ev_registrations, avg_electric_range, avg_base_msrp,
  ((20000 * total_ev_registrations::HUGEINT + sum(total_ev_registrations) OVER ()) // (2 * sum(total_ev_registrations) OVER ()))::DOUBLE / 100 AS market_share_pct
FROM agg_make
