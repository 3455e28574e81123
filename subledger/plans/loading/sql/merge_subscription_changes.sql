-- uses: subscription_states
SELECT * EXCLUDE (change_id, op, changed_at, state_number, ended_at), change_id AS last_change_id
FROM subscription_states
WHERE ended_at IS NULL AND op IS DISTINCT FROM 'D'
