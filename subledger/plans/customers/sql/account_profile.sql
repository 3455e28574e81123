-- uses: stage_subscriptions, stage_churn_events, account_usage
SELECT account_id, account_name,
    (SELECT count(*) FROM subscriptions WHERE account_id = a.account_id) AS subscriptions,
    (
        SELECT coalesce(sum(mrr_amount), 0) FROM stage_subscriptions
        WHERE account_id = a.account_id
            AND DATE '2024-12-31' BETWEEN start_date AND coalesce(end_date, 'infinity')
    )::DECIMAL(18, 2) AS current_mrr,
    (
        SELECT coalesce(sum(usage_count), 0) FROM account_usage WHERE account_id = a.account_id
    )::BIGINT AS usage_count,
    (SELECT max(usage_date) FROM account_usage WHERE account_id = a.account_id) AS last_used,
    (
        SELECT feature_name FROM account_usage
        WHERE account_id = a.account_id AND feature_name IS NOT NULL
        GROUP BY feature_name ORDER BY count(*) DESC, feature_name LIMIT 1
    ) AS top_feature,
    (
        SELECT count(DISTINCT ticket_id) FROM support_tickets WHERE account_id = a.account_id
    ) AS tickets,
    (
        SELECT count(DISTINCT churn_event_id) FROM churn_events WHERE account_id = a.account_id
    ) AS churn_notices,
    (SELECT max(churn_date) FROM stage_churn_events WHERE account_id = a.account_id) AS last_churn
FROM accounts AS a
