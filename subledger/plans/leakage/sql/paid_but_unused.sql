-- uses: paid_days, stage_feature_usage
SELECT subscription_id, min(paid_day) AS idle_from, max(paid_day) AS idle_to,
    count(*)::INT AS idle_days, account_id, mrr_amount
FROM (
    SELECT *,
        paid_day - (row_number() OVER (PARTITION BY subscription_id ORDER BY paid_day))::INT AS run
    FROM paid_days AS p
    ANTI JOIN stage_feature_usage AS u
        ON u.subscription_id = p.subscription_id AND u.usage_date = p.paid_day
)
GROUP BY subscription_id, account_id, mrr_amount, run
HAVING idle_days >= 60
