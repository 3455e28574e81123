-- uses: merge_subscription_changes
SELECT account_id, count(*) AS open_subscriptions, coalesce(sum(seats), 0)::BIGINT AS seats,
    coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr_amount
FROM merge_subscription_changes
WHERE account_id IS NOT NULL AND end_date IS NULL
GROUP BY ALL
