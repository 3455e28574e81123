-- uses: audited_days, loaded_usage
SELECT d.subscription_id, d.cl_date, d.account_id,
    replace(d.usage_status, 'Incorrect Used', 'Correct Not Used') AS old_status,
    d.usage_status AS new_status
FROM audited_days AS d
ANTI JOIN (FROM loaded_usage WHERE loaded_at < TIMESTAMP '2024-12-01') AS earlier
    ON earlier.subscription_id = d.subscription_id AND earlier.usage_date = d.cl_date
WHERE d.is_used = 1
