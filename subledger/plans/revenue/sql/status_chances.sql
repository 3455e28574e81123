-- uses: payment_status_transitions
SELECT from_status, to_status, share FROM payment_status_transitions
UNION
SELECT payment_status, payment_status, 1
FROM account_monthly_mart
WHERE payment_status NOT IN (SELECT from_status FROM payment_status_transitions)
