-- uses: account_moves
SELECT from_status, payment_status AS to_status, count(*) AS transitions,
    count(DISTINCT account_id) AS accounts,
    sum(act_month_usd - previous_usd)::DECIMAL(18, 2) AS act_change,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM account_moves
WHERE from_status IS NOT NULL
GROUP BY from_status, payment_status
