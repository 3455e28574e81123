-- uses: audited_days
SELECT cl_date, subscription_tier, usage_status, count(*) AS subscriptions,
    sum(is_used)::BIGINT AS used_subscriptions, count(DISTINCT account_id) AS accounts
FROM audited_days
GROUP BY ALL
