SELECT *, CAST(row_number() OVER (ORDER BY total_ev_registrations DESC, electric_vehicle_type ASC NULLS FIRST, cafv_eligibility ASC NULLS FIRST) AS INTEGER) AS position
FROM semantic_type
