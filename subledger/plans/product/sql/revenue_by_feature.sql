-- uses: stage_subscriptions, stage_feature_usage
SELECT usage_month, feature_name, count(DISTINCT subscription_id) AS subscriptions,
    count(*) AS usage_rows, sum(worth) AS attributed_usd
FROM (
    SELECT subscription_id, feature_name, date_trunc('month', usage_date)::DATE AS usage_month,
        mrr_amount::DOUBLE / count(*) OVER (PARTITION BY subscription_id, usage_month) AS worth
    FROM stage_feature_usage
    JOIN stage_subscriptions USING (subscription_id)
    WHERE mrr_amount > 0 AND start_date <= last_day(usage_date)
        AND (end_date IS NULL OR end_date >= start_date AND last_day(end_date) >= usage_date)
)
GROUP BY ALL
