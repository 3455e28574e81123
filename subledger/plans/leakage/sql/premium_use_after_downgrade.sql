-- uses: stage_subscriptions, stage_feature_usage
SELECT subscription_id, feature_name, account_id, plan_tier,
    min(usage_date) AS first_used, max(usage_date) AS last_used,
    count(DISTINCT usage_date)::INT AS used_days,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count
FROM stage_subscriptions AS s
JOIN stage_feature_usage AS u USING (subscription_id)
WHERE downgrade_flag
    AND usage_date BETWEEN start_date AND coalesce(end_date, 'infinity')
    AND plan_tier IN (SELECT plan_tier FROM plan_features)
    AND feature_name IN (SELECT feature_name FROM plan_features)
    AND NOT EXISTS (
        FROM plan_features AS p WHERE p.plan_tier = s.plan_tier AND p.feature_name = u.feature_name
    )
GROUP BY ALL
