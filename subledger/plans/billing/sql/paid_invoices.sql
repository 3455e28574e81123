SELECT *,
    CASE
        WHEN issued_on IS NULL THEN 'no_invoice'
        WHEN subscription_id IS NULL THEN 'no_subscription'
        WHEN period_start IS NULL OR period_end IS NULL THEN 'no_period'
        WHEN period_end < period_start THEN 'reversed_period'
    END AS reason
FROM (SELECT DISTINCT * FROM invoices)
FULL JOIN (
    SELECT invoice_id, count(*) AS payments, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM payments WHERE status = 'succeeded')
    GROUP BY ALL
) USING (invoice_id)
