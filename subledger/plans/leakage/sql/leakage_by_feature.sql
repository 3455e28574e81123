-- uses: audited_days
SELECT feature_name, usage_status, count(*) AS usage_rows,
    count(DISTINCT u.subscription_id) AS subscriptions,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS usage_duration_secs
FROM stage_feature_usage AS u
JOIN audited_days AS d ON d.subscription_id = u.subscription_id AND d.cl_date = u.usage_date
WHERE usage_status LIKE 'Incorrect%'
GROUP BY ALL
