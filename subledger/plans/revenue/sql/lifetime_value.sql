-- uses: status_chances
-- After 3,000 months the discount has shrunk the remaining terms to less than 1e-11.
WITH RECURSIVE chances AS MATERIALIZED (FROM status_chances),
future(months_ahead, payment_status, worth) AS (
    SELECT 0, payment_status, avg((act_month_usd > 0)::INT) FROM account_moves GROUP BY 2
    UNION ALL
    SELECT months_ahead + 1, from_status, sum(0.99 * share * worth)
    FROM future JOIN chances ON to_status = payment_status
    WHERE months_ahead < 3000
    GROUP BY ALL
)
SELECT account_id, payment_status, paying_months, mean_payment,
    mean_payment * paying_months AS lifetime_value
FROM (
    SELECT account_id, max(payment_status) FILTER (is_last) AS payment_status,
        avg(act_month_usd) FILTER (act_month_usd > 0) AS mean_payment
    FROM account_moves GROUP BY account_id
)
JOIN (
    SELECT payment_status, sum(worth) AS paying_months FROM future WHERE months_ahead > 0 GROUP BY 1
) USING (payment_status)
