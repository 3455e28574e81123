-- uses: stage_feature_usage
SELECT usage_month, feature_name, count(DISTINCT subscription_id) AS subscriptions,
    count(DISTINCT subscription_id) FILTER (usage_month = first_month) AS new_subscriptions,
    count(DISTINCT subscription_id) / max(active) AS reach,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS usage_duration_secs,
    coalesce(sum(error_count), 0)::BIGINT AS error_count,
    count(*) FILTER (is_beta_feature) AS beta_rows
FROM (
    SELECT *, date_trunc('month', usage_date)::DATE AS usage_month,
        min(usage_month) OVER (PARTITION BY subscription_id, feature_name) AS first_month,
        count(DISTINCT subscription_id) OVER (PARTITION BY usage_month) AS active
    FROM stage_feature_usage
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
)
GROUP BY ALL
