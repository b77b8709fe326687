SELECT s AS silver_rows, r AS reject_rows, f AS fact_rows, s = r + f AS balanced
FROM (SELECT (SELECT count(*) FROM silver) AS s, (SELECT count(*) FROM reject_rows) AS r, (SELECT count(*) FROM fact) AS f)
