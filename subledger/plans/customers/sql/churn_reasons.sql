-- uses: stage_churn_events, stage_subscriptions
SELECT churn_quarter, reason_code, count(*) AS notices, count(DISTINCT account_id) AS accounts,
    coalesce(sum(refund_amount_usd), 0)::DECIMAL(18, 2) AS refund_usd,
    count(*) FILTER (preceding_upgrade_flag) AS after_upgrade,
    count(*) FILTER (preceding_downgrade_flag) AS after_downgrade,
    count(*) FILTER (came_back) AS won_back,
    count(*) / sum(count(*)) OVER (PARTITION BY churn_quarter) AS share
FROM (
    SELECT DISTINCT *, date_trunc('quarter', churn_date)::DATE AS churn_quarter,
        EXISTS (
            FROM stage_subscriptions AS s
            WHERE s.account_id = e.account_id AND s.start_date - e.churn_date BETWEEN 1 AND 180
        ) AS came_back
    FROM stage_churn_events AS e
    WHERE churn_date IS NOT NULL
)
GROUP BY churn_quarter, reason_code
