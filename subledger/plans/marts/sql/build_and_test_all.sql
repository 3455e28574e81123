-- uses: data_test_report
WITH models(model, layer, row_count) AS (
    SELECT 'accounts', 'staging', count(*) FROM accounts
    UNION ALL SELECT 'subscriptions', 'staging', count(*) FROM subscriptions
    UNION ALL SELECT 'churn_events', 'staging', count(*) FROM churn_events
    UNION ALL SELECT 'feature_usage', 'staging', count(*) FROM feature_usage
    UNION ALL SELECT 'support_tickets', 'staging', count(*) FROM support_tickets
    UNION ALL SELECT 'calendar', 'staging', count(*) FROM calendar
    UNION ALL SELECT 'usage_by_month', 'intermediate', count(*) FROM usage_by_month
    UNION ALL SELECT 'subscription_month_fact', 'intermediate', count(*)
        FROM subscription_month_fact
    UNION ALL SELECT 'actual_revenue', 'intermediate', count(*) FROM actual_revenue
    UNION ALL SELECT 'account_monthly_mart', 'mart', count(*) FROM account_monthly_mart
    UNION ALL SELECT 'daily_usage_mart', 'mart', count(*) FROM daily_usage_mart
)
SELECT model, layer, row_count, count(test)::INT AS tests,
    count(*) FILTER (NOT passed)::INT AS failed_tests
FROM models
LEFT JOIN data_test_report USING (model)
GROUP BY ALL
