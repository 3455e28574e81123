-- uses: stage_churn_events, stage_support_tickets, account_usage
SELECT c.account_id, c.churn_date,
    coalesce(sum(usage_count) FILTER (churn_date - usage_date <= 30), 0)::BIGINT AS usage_last_30,
    coalesce(sum(usage_count) FILTER (churn_date - usage_date BETWEEN 31 AND 60), 0)::BIGINT
        AS usage_prior_30,
    max(usage_date) AS last_used,
    (
        SELECT count(DISTINCT ticket_id) FROM stage_support_tickets AS t
        WHERE t.account_id = c.account_id AND c.churn_date - t.submitted_at BETWEEN 1 AND 90
    ) AS tickets_last_90
FROM (SELECT DISTINCT account_id, churn_date FROM stage_churn_events) AS c
LEFT JOIN account_usage AS u ON u.account_id = c.account_id AND usage_date < churn_date
WHERE c.account_id IS NOT NULL AND churn_date IS NOT NULL
GROUP BY c.account_id, c.churn_date
