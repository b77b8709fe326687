SELECT state, count(*) AS vehicles FROM bronze_projection GROUP BY state
