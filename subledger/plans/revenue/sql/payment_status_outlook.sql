-- uses: status_chances
WITH RECURSIVE chances AS MATERIALIZED (FROM status_chances),
outlook(months_ahead, payment_status, expected_accounts) AS (
    SELECT 0, payment_status, sum(is_last::INT)::DOUBLE FROM account_moves GROUP BY payment_status
    UNION ALL
    SELECT months_ahead + 1, to_status, sum(expected_accounts * share)
    FROM outlook
    JOIN (FROM chances UNION ALL SELECT from_status, from_status, 0 FROM chances)
        ON from_status = payment_status
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM outlook WHERE months_ahead > 0
