-- uses: account_moves
SELECT cal_month, payment_status, count(*) AS accounts,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr_amount,
    sum(act_month_usd)::DECIMAL(18, 2) AS act_month_usd,
    sum(act_month_usd - previous_usd)::DECIMAL(18, 2) AS act_change
FROM account_moves
GROUP BY ALL
