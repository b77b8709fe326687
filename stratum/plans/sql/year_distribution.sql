SELECT model_year, count(*) AS vehicles FROM bronze_projection GROUP BY model_year
