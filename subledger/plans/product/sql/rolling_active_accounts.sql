-- uses: account_usage
SELECT cl_date, count(DISTINCT account_id) FILTER (usage_date = cl_date) AS active_1d,
    count(DISTINCT account_id) FILTER (usage_date > cl_date - 7) AS active_7d,
    count(DISTINCT account_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar
LEFT JOIN account_usage ON usage_date BETWEEN cl_date - 27 AND cl_date
GROUP BY cl_date
