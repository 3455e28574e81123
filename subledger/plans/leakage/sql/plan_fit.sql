-- uses: stage_subscriptions, stage_feature_usage
WITH tiers AS (
    SELECT plan_tier, list(feature_name) AS included FROM plan_features GROUP BY ALL
), recent AS (
    SELECT subscription_id, count(*) AS usage_rows, list(DISTINCT feature_name) AS used
    FROM stage_feature_usage
    WHERE DATE '2025-01-01' - usage_date BETWEEN 1 AND 90
        AND feature_name IN (SELECT feature_name FROM plan_features)
    GROUP BY ALL
)
SELECT s.subscription_id, account_id, mrr_amount, s.plan_tier, needed.plan_tier AS needed_tier,
    coalesce(usage_rows, 0) AS usage_rows,
    CASE
        WHEN used IS NULL THEN 'unused'
        WHEN NOT list_has_all(own.included, used) THEN 'too_small'
        WHEN len(needed.included) < len(own.included) THEN 'too_large'
        ELSE 'right'
    END AS fit
FROM stage_subscriptions AS s
JOIN tiers AS own ON own.plan_tier = s.plan_tier
LEFT JOIN recent ON recent.subscription_id = s.subscription_id
LEFT JOIN tiers AS needed ON list_has_all(needed.included, used)
WHERE DATE '2024-12-31' BETWEEN start_date AND coalesce(end_date, 'infinity')
    AND mrr_amount > 0 AND is_trial IS NOT TRUE
QUALIFY row_number()
    OVER (PARTITION BY s.subscription_id ORDER BY len(needed.included), needed.plan_tier) = 1
