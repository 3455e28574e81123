-- uses: account_monthly_mart, daily_usage_mart
SELECT *
FROM (
    SELECT 'account_monthly_mart' AS model, 'payment_status' AS column_name,
        payment_status AS checked_value, count(*) AS row_count,
        payment_status IN ('Before Activate', 'First Payment', 'Retain', 'Stop Paying',
            'Reactivate', 'Expansion', 'Contraction', 'Suspended') AS accepted
    FROM account_monthly_mart GROUP BY 3
    UNION ALL SELECT 'daily_usage_mart', 'usage_status', usage_status, count(*),
        regexp_full_match(usage_status,
            'Correct|(Incorrect|Correct Not) Used (Before Start|After Churn|After Expiration)')
        FROM daily_usage_mart GROUP BY 3
    UNION ALL SELECT 'subscriptions', 'plan_tier', plan_tier, count(*),
        plan_tier IN (SELECT plan_tier FROM plan_features) FROM subscriptions GROUP BY 3
    UNION ALL SELECT 'feature_usage', 'feature_name', feature_name, count(*),
        feature_name IN (SELECT feature_name FROM plan_features) FROM feature_usage GROUP BY 3
)
WHERE checked_value IS NOT NULL
