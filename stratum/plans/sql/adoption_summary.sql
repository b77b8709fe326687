SELECT state, model_year, total_ev_registrations, avg_electric_range, avg_base_msrp FROM agg_state_year
