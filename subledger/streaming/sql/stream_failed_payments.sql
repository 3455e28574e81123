WITH charges AS (
    SELECT *, status = 'failed' AS failed,
        row_number() OVER in_order AS place,
        count(*) FILTER (status = 'succeeded')
            OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM (SELECT DISTINCT * FROM payments)
    WHERE invoice_id IS NOT NULL AND amount > 0 AND status IN ('failed', 'succeeded')
    WINDOW in_order AS (PARTITION BY invoice_id ORDER BY attempted_at, payment_id)
)
SELECT first(payment_id ORDER BY place) AS case_id, invoice_id,
    min(attempted_at) AS failed_at,
    first(method ORDER BY place) AS method,
    first(failure_code ORDER BY place) AS failure_code,
    first(amount ORDER BY place) AS at_risk_usd,
    count(*) FILTER (failed) AS failures,
    max(attempted_at) FILTER (failed) AS last_failed_at,
    max(attempted_at) FILTER (NOT failed) AS recovered_at,
    max(amount) FILTER (NOT failed) AS recovered_usd
FROM charges
GROUP BY invoice_id, run
HAVING failures > 0
