-- uses: audited_days
SELECT cal_month,
    row_number() OVER (PARTITION BY cal_month ORDER BY leak_days DESC, account_id)::INT AS place,
    account_id, account_name, leak_days, subscriptions
FROM (
    SELECT date_trunc('month', cl_date)::DATE AS cal_month, account_id, count(*) AS leak_days,
        count(DISTINCT subscription_id) AS subscriptions
    FROM audited_days
    WHERE usage_status LIKE 'Incorrect%' AND account_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN accounts USING (account_id)
QUALIFY place <= 10
