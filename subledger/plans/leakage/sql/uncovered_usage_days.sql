-- uses: stage_subscriptions, account_usage
SELECT d.account_id, usage_date, usage_rows, usage_count,
    max(least(end_date, usage_date)) FILTER (start_date IS NOT NULL) AS last_covered
FROM (
    SELECT account_id, usage_date, count(*) AS usage_rows,
        coalesce(sum(usage_count), 0)::BIGINT AS usage_count
    FROM account_usage WHERE usage_date IS NOT NULL GROUP BY ALL
) AS d
LEFT JOIN (FROM stage_subscriptions WHERE (end_date < start_date) IS NOT TRUE) AS s
    ON s.account_id = d.account_id AND start_date <= usage_date
GROUP BY d.account_id, usage_date, usage_rows, usage_count
HAVING last_covered IS DISTINCT FROM usage_date
