-- uses: audited_days
SELECT subscription_id, cl_date AS usage_date, account_id, usage_status
FROM audited_days
WHERE usage_status LIKE 'Incorrect%'
