-- uses: actual_revenue
SELECT account_id, month_trunc, count(*) AS subscriptions, refund_amount_usd AS refund_usd,
    sum(refund_amount_usd)::DECIMAL(18, 2) AS deducted_usd,
    sum(act_month_usd)::DECIMAL(18, 2) AS act_month_usd,
    (sum(act_month_usd + refund_amount_usd) - refund_amount_usd)::DECIMAL(18, 2) AS corrected_usd
FROM actual_revenue
WHERE refund_amount_usd <> 0
GROUP BY account_id, month_trunc, refund_amount_usd
