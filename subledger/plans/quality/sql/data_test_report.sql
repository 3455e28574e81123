-- uses: stage_feature_usage, subscription_month_fact, account_monthly_mart, daily_usage_mart
WITH counted(model, test, column_name, violations) AS (
    SELECT 'accounts', 'not_null', 'account_id', count(*) - count(account_id) FROM accounts
    UNION ALL SELECT 'subscriptions', 'not_null', 'subscription_id',
        count(*) - count(subscription_id) FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'not_null', 'account_id',
        count(*) - count(account_id) FROM subscriptions
    UNION ALL SELECT 'churn_events', 'not_null', 'churn_event_id',
        count(*) - count(churn_event_id) FROM churn_events
    UNION ALL SELECT 'support_tickets', 'not_null', 'ticket_id',
        count(*) - count(ticket_id) FROM support_tickets
    UNION ALL SELECT 'feature_usage', 'not_null', 'usage_id',
        count(*) - count(usage_id) FROM feature_usage
    UNION ALL SELECT 'feature_usage', 'not_null', 'subscription_id',
        count(*) - count(subscription_id) FROM feature_usage
    UNION ALL SELECT 'subscription_month_fact', 'not_null', 'subscription_id',
        count(*) - count(subscription_id) FROM subscription_month_fact
    UNION ALL SELECT 'subscription_month_fact', 'not_null', 'month_trunc',
        count(*) - count(month_trunc) FROM subscription_month_fact
    UNION ALL SELECT 'subscription_month_fact', 'not_null', 'account_id',
        count(*) - count(account_id) FROM subscription_month_fact
    UNION ALL SELECT 'usage_by_month', 'not_null', 'subscription_id',
        count(*) - count(subscription_id) FROM usage_by_month
    UNION ALL SELECT 'account_monthly_mart', 'not_null', 'account_id',
        count(*) - count(account_id) FROM account_monthly_mart
    UNION ALL SELECT 'account_monthly_mart', 'not_null', 'cal_month',
        count(*) - count(cal_month) FROM account_monthly_mart
    UNION ALL SELECT 'accounts', 'unique', 'account_id', count(id)
        FROM (SELECT account_id AS id FROM accounts GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'subscriptions', 'unique', 'subscription_id', count(id)
        FROM (SELECT subscription_id AS id FROM subscriptions GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'churn_events', 'unique', 'churn_event_id', count(id)
        FROM (SELECT churn_event_id AS id FROM churn_events GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'support_tickets', 'unique', 'ticket_id', count(id)
        FROM (SELECT ticket_id AS id FROM support_tickets GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'feature_usage', 'grain', '*', count(*) FROM (
        SELECT 1 FROM stage_feature_usage WHERE usage_date >= DATE '2024-12-29'
        GROUP BY usage_id, subscription_id HAVING count(*) > 1)
    UNION ALL SELECT 'daily_usage_mart', 'grain', '*', count(*) FROM (
        SELECT 1 FROM daily_usage_mart WHERE cl_date >= DATE '2024-12-29'
        GROUP BY subscription_id, account_id, cl_date HAVING count(*) > 1)
    UNION ALL SELECT 'subscription_month_fact', 'grain', '*', count(*) FROM (
        SELECT 1 FROM subscription_month_fact WHERE month_trunc >= DATE '2024-10-01'
        GROUP BY subscription_id, month_trunc HAVING count(*) > 1)
    UNION ALL SELECT 'usage_by_month', 'grain', '*', count(*) FROM (
        SELECT 1 FROM usage_by_month WHERE usage_month >= DATE '2024-10-01'
        GROUP BY subscription_id, usage_month HAVING count(*) > 1)
    UNION ALL SELECT 'account_monthly_mart', 'grain', '*', count(*) FROM (
        SELECT 1 FROM account_monthly_mart WHERE cal_month >= DATE '2024-10-01'
        GROUP BY account_id, cal_month HAVING count(*) > 1)
    UNION ALL SELECT 'churn_events', 'relationships', 'account_id', count(account_id)
        FROM stage_churn_events ANTI JOIN subscriptions USING (account_id)
        WHERE churn_date >= DATE '2024-12-29'
    UNION ALL SELECT 'account_monthly_mart', 'accepted_values', 'payment_status',
        count(DISTINCT payment_status) FROM account_monthly_mart
        WHERE payment_status NOT IN ('Before Activate', 'First Payment', 'Retain', 'Stop Paying',
            'Reactivate', 'Expansion', 'Contraction', 'Suspended')
    UNION ALL SELECT 'daily_usage_mart', 'accepted_values', 'usage_status',
        count(DISTINCT usage_status) FROM daily_usage_mart
        WHERE NOT regexp_full_match(usage_status,
            'Correct|(Incorrect|Correct Not) Used (Before Start|After Churn|After Expiration)')
)
SELECT *, violations = 0 AS passed FROM counted
