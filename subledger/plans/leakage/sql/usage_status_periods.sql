-- uses: audited_days
SELECT subscription_id, min(cl_date) AS from_date, max(cl_date) AS to_date, account_id,
    usage_status, count(*)::INT AS days, sum(is_used)::INT AS used_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY cl_date)
        - row_number() OVER (PARTITION BY subscription_id, usage_status ORDER BY cl_date) AS run
    FROM audited_days
)
GROUP BY subscription_id, account_id, usage_status, run
