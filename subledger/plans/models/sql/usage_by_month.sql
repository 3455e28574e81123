-- uses: stage_feature_usage
SELECT subscription_id, date_trunc('month', usage_date)::DATE AS usage_month,
    sum(usage_count)::BIGINT AS usage_count
FROM stage_feature_usage
GROUP BY ALL
