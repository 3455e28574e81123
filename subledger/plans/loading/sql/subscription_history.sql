-- uses: subscription_states
SELECT subscription_id,
    row_number() OVER (PARTITION BY subscription_id ORDER BY min(state_number))::INT AS version,
    plan_tier, seats, mrr_amount, end_date,
    first(changed_at ORDER BY state_number) AS valid_from,
    last(ended_at ORDER BY state_number) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, state_number - row_number() OVER (
        PARTITION BY subscription_id, plan_tier, seats, mrr_amount, end_date ORDER BY state_number
    ) AS run
    FROM subscription_states
    WHERE op IS DISTINCT FROM 'D'
)
GROUP BY subscription_id, plan_tier, seats, mrr_amount, end_date, run
