-- uses: actual_revenue
SELECT account_id, month_trunc, count(*) AS subscriptions,
    max(is_churned) AS is_churned, max(is_started) AS is_started,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr_amount,
    sum(refund_amount_usd)::DECIMAL(18, 2) AS refund_amount_usd,
    sum(act_month_usd)::DECIMAL(18, 2) AS act_month_usd,
    sum(usage_count)::BIGINT AS usage_count
FROM actual_revenue
GROUP BY ALL
