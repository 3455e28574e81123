-- uses: paid_invoices
SELECT invoice_id, reason, coalesce(amount, 0)::DECIMAL(18, 2) AS invoiced_usd,
    coalesce(payments, 0) AS payments, coalesce(paid, 0)::DECIMAL(18, 2) AS paid_usd
FROM paid_invoices
WHERE reason IS NOT NULL
