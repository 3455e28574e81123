-- uses: account_monthly_mart
SELECT later.cal_month, count(*) AS base_accounts,
    sum(earlier.act_month_usd)::DECIMAL(18, 2) AS base_usd,
    sum(later.act_month_usd)::DECIMAL(18, 2) AS current_usd,
    sum(greatest(0, least(later.act_month_usd, earlier.act_month_usd)))::DECIMAL(18, 2) AS kept_usd,
    current_usd::DOUBLE / base_usd::DOUBLE AS net_retention,
    kept_usd::DOUBLE / base_usd::DOUBLE AS gross_retention
FROM account_monthly_mart AS earlier
JOIN account_monthly_mart AS later ON later.account_id = earlier.account_id
    AND later.cal_month = earlier.cal_month + INTERVAL 12 MONTH
WHERE earlier.act_month_usd > 0
GROUP BY later.cal_month
