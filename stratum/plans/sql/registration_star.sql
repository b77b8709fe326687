SELECT f.vehicle_registration_id, l.state, l.county, l.city, l.postal_code, m.make, m.model, m.model_year,
       f.electric_range, f.base_msrp
FROM fact f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_make_model m ON f.make_model_key = m.make_model_key
