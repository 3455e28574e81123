-- uses: actual_revenue
SELECT r.month_trunc, s.plan_tier, sum(r.mrr_amount)::DECIMAL(18, 2) AS expected_usd,
    sum(r.mrr_amount - r.refund_amount_usd - r.act_month_usd)::DECIMAL(18, 2) AS churn_loss_usd,
    sum(r.refund_amount_usd)::DECIMAL(18, 2) AS refund_usd,
    sum(r.act_month_usd)::DECIMAL(18, 2) AS actual_usd,
    actual_usd::DOUBLE / nullif(expected_usd, 0)::DOUBLE AS realization
FROM actual_revenue AS r
JOIN subscriptions AS s USING (subscription_id)
GROUP BY r.month_trunc, s.plan_tier
