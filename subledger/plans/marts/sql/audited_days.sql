-- uses: stage_subscriptions, stage_churn_events, stage_feature_usage
WITH days AS (
    SELECT s.subscription_id, s.account_id, c.cl_date, s.plan_tier AS subscription_tier,
        s.start_date, coalesce(s.end_date, DATE '2999-01-01') AS end_date,
        EXISTS (
            FROM stage_feature_usage AS u
            WHERE u.subscription_id = s.subscription_id AND u.usage_date = c.cl_date
        )::INT AS is_used,
        (
            SELECT count(*) FROM stage_churn_events AS e
            WHERE e.account_id = s.account_id AND e.churn_date = c.cl_date
        ) AS notices
    FROM stage_subscriptions AS s
    JOIN calendar AS c
        ON c.cl_date >= DATE '2023-01-01' AND date_diff('month', c.cl_date, s.start_date) <= 1
), flagged AS (
    SELECT *,
        (sum(notices) OVER (PARTITION BY subscription_id ORDER BY cl_date) > 0)::INT AS is_churned,
        (cl_date = start_date)::INT AS is_started
    FROM days
)
SELECT *,
    coalesce(
        if(is_used = 1, 'Incorrect Used ', 'Correct Not Used ') || CASE
            WHEN cl_date BETWEEN start_date AND end_date
                THEN if(is_churned = 1, 'After Churn', NULL)
            WHEN cl_date >= end_date THEN 'After Expiration'
            ELSE 'Before Start'
        END,
        'Correct'
    ) AS usage_status
FROM flagged
