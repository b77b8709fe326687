SELECT ev_type, count(*) AS vehicles FROM bronze_projection GROUP BY ev_type
