-- uses: stage_churn_events
SELECT churn_event_id, account_id, churn_date, refund_amount_usd,
    account_id IN (SELECT account_id FROM accounts) AS in_accounts,
    (churn_date >= DATE '2024-12-29') IS TRUE AS is_recent
FROM stage_churn_events
ANTI JOIN subscriptions USING (account_id)
WHERE account_id IS NOT NULL
