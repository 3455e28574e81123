-- uses: actual_revenue
WITH sums AS (
    SELECT account_id, count(subscription_id) AS months,
        coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr_total,
        coalesce(sum(act_month_usd), 0)::DECIMAL(18, 2) AS act_total,
        coalesce(sum(usage_count), 0)::BIGINT AS usage_total
    FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM subscriptions)
    LEFT JOIN actual_revenue USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id,
    CASE
        WHEN NOT EXISTS (FROM subscriptions AS s WHERE s.account_id = sums.account_id)
            THEN 'no_subscription'
        WHEN months = 0 THEN 'not_observed'
        WHEN mrr_total <= 0 THEN 'no_mrr'
        ELSE 'no_actual_revenue'
    END AS reason,
    mrr_total, act_total, usage_total
FROM sums
WHERE mrr_total <= 0 OR act_total <= 0
