-- uses: audited_days
SELECT subscription_id, d.account_id,
    count(*) FILTER (usage_status LIKE '%Before Start')::INT AS days_before_start,
    count(*) FILTER (usage_status LIKE '%After Churn')::INT AS days_after_churn,
    count(*) FILTER (usage_status LIKE '%After Expiration')::INT AS days_after_expiration,
    min(cl_date) AS first_leak, max(cl_date) AS last_leak,
    sum(coalesce(mrr_amount, 0)::DOUBLE / day(last_day(cl_date))) AS leaked_usd
FROM audited_days AS d
JOIN subscriptions USING (subscription_id)
WHERE usage_status LIKE 'Incorrect%'
GROUP BY ALL
