SELECT vehicle_registration_id, ev_type_key FROM fact WHERE ev_type_key NOT IN (SELECT ev_type_key FROM dim_ev_type)
