-- uses: stage_subscriptions, stage_feature_usage
SELECT start_date AS opening, end_date AS closing FROM stage_subscriptions
UNION ALL
SELECT usage_date, usage_date FROM stage_feature_usage
