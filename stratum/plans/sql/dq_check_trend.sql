-- Per day and check: distinct logged results, failures in any letter case and the worst affected-row count.
SELECT CAST(check_timestamp AS DATE) AS check_date, check_name, check_category, count(*) AS results,
  count(*) FILTER (WHERE upper(check_result) = 'FAIL') AS failed_results, max(affected_row_count) AS max_affected_rows
FROM (SELECT DISTINCT * FROM dq_results)
GROUP BY ALL
