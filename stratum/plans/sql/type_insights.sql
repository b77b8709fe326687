SELECT electric_vehicle_type, cafv_eligibility, total_ev_registrations, avg_electric_range, avg_base_msrp FROM agg_type
