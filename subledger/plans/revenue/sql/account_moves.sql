-- uses: account_monthly_mart
SELECT *,
    lag(payment_status) OVER by_month AS from_status,
    lag(act_month_usd, 1, 0) OVER by_month AS previous_usd,
    lead(cal_month) OVER by_month IS NULL AS is_last
FROM account_monthly_mart
WINDOW by_month AS (PARTITION BY account_id ORDER BY cal_month)
