SELECT * FROM agg_state_year ORDER BY total_ev_registrations DESC, state ASC NULLS FIRST, model_year ASC NULLS FIRST LIMIT 20
