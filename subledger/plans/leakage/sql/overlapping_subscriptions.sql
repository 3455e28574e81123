-- uses: paid_days
SELECT account_id, min(paid_day) AS from_date, max(paid_day) AS to_date,
    max(held) AS peak_subscriptions, max(price)::DECIMAL(18, 2) AS peak_mrr
FROM (
    SELECT account_id, paid_day, count(*) AS held, sum(mrr_amount) AS price,
        paid_day - (row_number() OVER (PARTITION BY account_id ORDER BY paid_day))::INT AS run
    FROM paid_days
    WHERE account_id IS NOT NULL
    GROUP BY account_id, paid_day
    HAVING held > 1
)
GROUP BY account_id, run
