-- uses: account_moves
SELECT cal_month, sum(is_started)::BIGINT AS started_accounts,
    sum(is_churned)::BIGINT AS churned_accounts,
    count(*) FILTER (act_month_usd > 0) AS paying_accounts,
    paying_accounts - lag(paying_accounts, 1, 0) OVER (ORDER BY cal_month) AS net_change,
    avg(is_churned) FILTER (previous_usd > 0) AS churn_rate
FROM account_moves
GROUP BY cal_month
