-- uses: daily_usage_mart
SELECT subscription_id, account_id, cl_date, count(*) AS row_count,
    cl_date >= DATE '2024-12-29' AS is_recent
FROM daily_usage_mart
GROUP BY ALL
HAVING row_count > 1
