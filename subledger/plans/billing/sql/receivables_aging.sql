WITH month_ends AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', issued_on), DATE '2024-12-31', INTERVAL 1 MONTH))) AS month_end
    FROM (SELECT DISTINCT * FROM invoices)
), balances AS (
    SELECT i.invoice_id, subscription_id, month_end,
        month_end - coalesce(due_on, issued_on) AS late,
        coalesce(any_value(i.amount), 0) - coalesce(sum(p.amount), 0) AS balance
    FROM month_ends AS i
    LEFT JOIN (SELECT DISTINCT * FROM payments WHERE status = 'succeeded') AS p
        ON p.invoice_id = i.invoice_id AND attempted_at::DATE <= month_end
    GROUP BY ALL
)
SELECT account_id, month_end, count(*) AS open_invoices,
    sum(if(late <= 0, owed, 0))::DECIMAL(18, 2) AS not_due_usd,
    sum(if(late BETWEEN 1 AND 30, owed, 0))::DECIMAL(18, 2) AS days_1_30_usd,
    sum(if(late BETWEEN 31 AND 60, owed, 0))::DECIMAL(18, 2) AS days_31_60_usd,
    sum(if(late BETWEEN 61 AND 90, owed, 0))::DECIMAL(18, 2) AS days_61_90_usd,
    sum(if(late > 90, owed, 0))::DECIMAL(18, 2) AS over_90_usd,
    sum(least(balance, 0))::DECIMAL(18, 2) AS credit_usd,
    sum(balance)::DECIMAL(18, 2) AS balance_usd
FROM (SELECT *, greatest(balance, 0) AS owed FROM balances WHERE balance <> 0)
LEFT JOIN subscriptions USING (subscription_id)
GROUP BY ALL
