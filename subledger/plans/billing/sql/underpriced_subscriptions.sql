-- uses: stage_subscriptions
WITH priced AS (
    SELECT *, (seats * seat_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS list_mrr
    FROM stage_subscriptions
    JOIN list_prices USING (plan_tier, billing_frequency)
    WHERE is_trial IS NOT TRUE AND seats > 0
        AND start_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    QUALIFY row_number()
        OVER (PARTITION BY subscription_id ORDER BY valid_from DESC, price_id DESC) = 1
)
SELECT subscription_id, account_id, plan_tier, mrr_amount, list_mrr,
    (list_mrr - mrr_amount)::DECIMAL(18, 2) AS shortfall_usd,
    shortfall_usd::DOUBLE / nullif(list_mrr, 0)::DOUBLE AS discount,
    (shortfall_usd * greatest(
        date_diff('month', start_date, least(end_date, DATE '2024-12-31')) + 1, 0)
    )::DECIMAL(18, 2) AS forgone_usd
FROM priced
WHERE mrr_amount < list_mrr
