-- uses: stage_subscriptions
SELECT cl_date, count(subscription_id) AS subscriptions, count(DISTINCT account_id) AS accounts,
    coalesce(sum(seats), 0)::BIGINT AS seats,
    coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr_amount
FROM calendar
LEFT JOIN stage_subscriptions ON cl_date BETWEEN start_date AND coalesce(end_date, 'infinity')
GROUP BY ALL
