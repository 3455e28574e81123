-- uses: stage_subscriptions, observed_months, usage_by_month, refund_by_account_month
SELECT subscription_id, account_id, month_trunc, start_date, last_day AS end_date,
    (churn_months > 0)::INT AS churn_flg, price AS mrr_amount, refund AS refund_amount_usd,
    usage_count, is_churned, (month_trunc <= start_date)::INT AS is_started,
    (if(churn_months > is_churned, 0, price) - refund)::DECIMAL(18, 2) AS act_month_usd
FROM (
    SELECT s.subscription_id, s.account_id, m.month_trunc, s.start_date,
        coalesce(s.end_date, DATE '2999-01-01') AS last_day,
        if(m.month_trunc > last_day, 0, coalesce(s.mrr_amount, 0)) AS price,
        coalesce(r.refund_amount_usd, 0) AS refund,
        coalesce(u.usage_count, 0) AS usage_count,
        (r.churn_rows IS NOT NULL)::INT AS is_churned,
        count(r.churn_rows)
            OVER (PARTITION BY s.subscription_id ORDER BY m.month_trunc) AS churn_months
    FROM stage_subscriptions AS s
    JOIN observed_months AS m ON last_day(m.month_trunc) >= s.start_date
    LEFT JOIN refund_by_account_month AS r
        ON r.account_id = s.account_id AND r.churn_month = m.month_trunc
    LEFT JOIN usage_by_month AS u
        ON u.subscription_id = s.subscription_id AND u.usage_month = m.month_trunc
)
