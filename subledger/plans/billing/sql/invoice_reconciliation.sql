-- uses: stage_subscriptions, paid_invoices
WITH covered AS (
    SELECT subscription_id, period_end,
        (coalesce(amount, 0) * 100)::BIGINT AS invoiced, (coalesce(paid, 0) * 100)::BIGINT AS paid,
        date_diff('month', period_start, period_end) + 1 AS months,
        unnest(generate_series(date_trunc('month', period_start),
            least(period_end, DATE '2024-12-31'), INTERVAL 1 MONTH))::DATE AS cal_month
    FROM paid_invoices
    WHERE reason IS NULL
), amounts AS (
    SELECT subscription_id, cal_month,
        0.01 * (invoiced // months + is_last * (invoiced % months)) AS invoiced,
        0.01 * (paid // months + is_last * (paid % months)) AS paid
    FROM (SELECT *, (cal_month = date_trunc('month', period_end))::INT AS is_last FROM covered)
    UNION ALL BY NAME
    SELECT subscription_id, mrr_amount AS contracted,
        unnest(generate_series(date_trunc('month', start_date),
            least(end_date, DATE '2024-12-31'), INTERVAL 1 MONTH))::DATE AS cal_month
    FROM stage_subscriptions
)
SELECT subscription_id, cal_month,
    coalesce(sum(contracted), 0)::DECIMAL(18, 2) AS contracted_usd,
    coalesce(sum(invoiced), 0)::DECIMAL(18, 2) AS invoiced_usd,
    coalesce(sum(paid), 0)::DECIMAL(18, 2) AS paid_usd,
    CASE
        WHEN invoiced_usd = contracted_usd THEN 'billed'
        WHEN invoiced_usd > contracted_usd THEN 'overbilled'
        WHEN invoiced_usd = 0 THEN 'unbilled'
        ELSE 'underbilled'
    END AS billing,
    CASE
        WHEN paid_usd = invoiced_usd THEN 'settled'
        WHEN paid_usd > invoiced_usd THEN 'overpaid'
        ELSE 'unpaid'
    END AS collection
FROM amounts
GROUP BY subscription_id, cal_month
