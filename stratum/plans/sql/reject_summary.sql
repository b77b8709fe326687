SELECT reject_reason, count(*) AS rejected_rows FROM reject_rows GROUP BY reject_reason
