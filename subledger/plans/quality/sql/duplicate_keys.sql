SELECT *
FROM (
    SELECT 'accounts' AS table_name, account_id AS key_value, count(*) AS row_count,
        count(DISTINCT t) AS versions
    FROM accounts AS t GROUP BY 2
    UNION ALL SELECT 'subscriptions', subscription_id, count(*), count(DISTINCT t)
        FROM subscriptions AS t GROUP BY 2
    UNION ALL SELECT 'churn_events', churn_event_id, count(*), count(DISTINCT t)
        FROM churn_events AS t GROUP BY 2
    UNION ALL SELECT 'support_tickets', ticket_id, count(*), count(DISTINCT t)
        FROM support_tickets AS t GROUP BY 2
)
WHERE key_value IS NOT NULL AND row_count > 1
