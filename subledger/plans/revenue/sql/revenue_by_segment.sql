-- uses: account_monthly_mart
SELECT year(cal_month)::INT AS cal_year,
    grouping(industry, country, referral_source)::INT AS rolled_up,
    industry, country, referral_source,
    count(DISTINCT account_id) FILTER (act_month_usd > 0) AS paying_accounts,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr_amount,
    sum(act_month_usd)::DECIMAL(18, 2) AS act_month_usd
FROM account_monthly_mart
LEFT JOIN accounts USING (account_id)
GROUP BY cal_year, CUBE (industry, country, referral_source)
