-- uses: stage_churn_events, account_usage
SELECT account_id, churn_date, count(*) AS usage_rows,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count, max(usage_date) AS last_used
FROM (SELECT DISTINCT account_id, churn_date FROM stage_churn_events)
JOIN account_usage USING (account_id)
WHERE usage_date - churn_date BETWEEN 1 AND 30
GROUP BY ALL
