SELECT 'accounts' AS table_name, 'account_id' AS column_name, account_id AS row_id,
    signup_date AS raw_date
FROM accounts WHERE account_id IS NULL
UNION ALL SELECT 'subscriptions', 'subscription_id', subscription_id, start_date
    FROM subscriptions WHERE subscription_id IS NULL
UNION ALL SELECT 'subscriptions', 'account_id', subscription_id, start_date
    FROM subscriptions WHERE account_id IS NULL
UNION ALL SELECT 'churn_events', 'churn_event_id', churn_event_id, churn_date
    FROM churn_events WHERE churn_event_id IS NULL
UNION ALL SELECT 'feature_usage', 'usage_id', usage_id, usage_date
    FROM feature_usage WHERE usage_id IS NULL
UNION ALL SELECT 'feature_usage', 'subscription_id', usage_id, usage_date
    FROM feature_usage WHERE subscription_id IS NULL
UNION ALL SELECT 'support_tickets', 'ticket_id', ticket_id, submitted_at
    FROM support_tickets WHERE ticket_id IS NULL
