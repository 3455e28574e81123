-- uses: stage_subscriptions
SELECT subscription_id, account_id, mrr_amount,
    unnest(generate_series(start_date, least(end_date, DATE '2024-12-31'), INTERVAL 1 DAY))::DATE
        AS paid_day
FROM stage_subscriptions
WHERE mrr_amount > 0
