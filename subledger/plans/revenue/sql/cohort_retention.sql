-- uses: account_monthly_mart
SELECT cohort_month, date_diff('month', cohort_month, cal_month)::INT AS months_since,
    count(*) AS cohort_accounts, count(*) FILTER (act_month_usd > 0) AS paying_accounts,
    sum(act_month_usd)::DECIMAL(18, 2) AS act_month_usd,
    paying_accounts / cohort_accounts AS retention
FROM account_monthly_mart
JOIN (
    SELECT account_id, min(cal_month) AS cohort_month
    FROM account_monthly_mart WHERE act_month_usd > 0 GROUP BY ALL
) USING (account_id)
WHERE cal_month >= cohort_month
GROUP BY cohort_month, cal_month
