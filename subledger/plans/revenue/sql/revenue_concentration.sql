-- uses: account_monthly_mart
SELECT account_id, act_total, row_number() OVER ranking AS revenue_rank,
    (sum(act_total) OVER ranking)::DECIMAL(18, 2) AS running_usd,
    running_usd::DOUBLE / (sum(act_total) OVER ())::DOUBLE AS running_share
FROM (
    SELECT account_id, sum(act_month_usd)::DECIMAL(18, 2) AS act_total
    FROM account_monthly_mart GROUP BY ALL
)
WINDOW ranking AS (ORDER BY act_total DESC, account_id)
