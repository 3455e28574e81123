-- uses: stage_feature_usage, stage_subscriptions
SELECT subscription_id, reason, count(*) AS usage_rows,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count
FROM (
    SELECT u.subscription_id, u.usage_count,
        CASE
            WHEN u.subscription_id IS NULL THEN 'no_subscription_id'
            WHEN s.subscription_id IS NULL THEN 'unknown_subscription'
            WHEN u.usage_date IS NULL THEN 'no_usage_date'
            WHEN s.start_date IS NULL THEN 'no_start_date'
            WHEN u.usage_date < DATE '2023-01-01' THEN 'before_log'
            WHEN date_diff('month', u.usage_date, s.start_date) > 1 THEN 'before_lead_in'
            WHEN u.usage_date NOT IN (SELECT cl_date FROM calendar) THEN 'outside_calendar'
        END AS reason
    FROM stage_feature_usage AS u
    LEFT JOIN stage_subscriptions AS s ON s.subscription_id = u.subscription_id
)
WHERE reason IS NOT NULL
GROUP BY ALL
