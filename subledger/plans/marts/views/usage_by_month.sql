SELECT subscription_id, trunc(usage_date, 'month') AS usage_month, sum(usage_count) AS usage_count
FROM {schema}.feature_usage
GROUP BY ALL
