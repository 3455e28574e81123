WITH texts(table_name, column_name, raw_value) AS (
    SELECT 'accounts', 'signup_date', signup_date FROM accounts
    UNION ALL SELECT 'subscriptions', 'start_date', start_date FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'end_date', end_date FROM subscriptions
    UNION ALL SELECT 'churn_events', 'churn_date', churn_date FROM churn_events
    UNION ALL SELECT 'feature_usage', 'usage_date', usage_date FROM feature_usage
    UNION ALL SELECT 'support_tickets', 'submitted_at', submitted_at FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'closed_at', closed_at FROM support_tickets
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND raw_value >= '0001' THEN try_cast(raw_value AS TIMESTAMP) END AS moment
    FROM texts
)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM parsed
WHERE raw_value IS NOT NULL
    AND (moment IS NULL OR (table_name <> 'support_tickets' AND length(raw_value) > 10))
GROUP BY ALL
