-- uses: actual_revenue
SELECT *, (refunded_so_far - paid_so_far)::DECIMAL(18, 2) AS excess_usd
FROM (
    SELECT account_id, churn_month AS cal_month, refund_amount_usd AS refund_usd,
        sum(refund_amount_usd) OVER (PARTITION BY account_id ORDER BY churn_month)::DECIMAL(18, 2)
            AS refunded_so_far,
        (
            SELECT coalesce(sum(a.act_month_usd + a.refund_amount_usd), 0)
            FROM actual_revenue AS a
            WHERE a.account_id = r.account_id AND a.month_trunc <= r.churn_month
        )::DECIMAL(18, 2) AS paid_so_far
    FROM refund_by_account_month AS r
    WHERE account_id IS NOT NULL AND churn_month IN (SELECT month_trunc FROM observed_months)
)
WHERE refund_usd > 0 AND excess_usd > 0
