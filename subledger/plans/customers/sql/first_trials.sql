-- uses: stage_subscriptions
SELECT t.account_id, t.trial_date, min(s.start_date - t.trial_date) AS days_to_pay
FROM (
    SELECT account_id, min(start_date) AS trial_date
    FROM stage_subscriptions
    WHERE is_trial AND account_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
) AS t
LEFT JOIN stage_subscriptions AS s ON s.account_id = t.account_id AND s.is_trial IS NOT TRUE
    AND s.mrr_amount > 0 AND s.start_date BETWEEN t.trial_date AND t.trial_date + 30
GROUP BY ALL
