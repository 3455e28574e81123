-- uses: stage_subscriptions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY start_date, subscription_id) AS n
    FROM stage_subscriptions
    WHERE start_date IS NOT NULL AND is_trial IS NOT TRUE
)
SELECT a.plan_tier AS from_tier, b.plan_tier AS to_tier, count(*) AS moves,
    count(*) FILTER (b.upgrade_flag) AS flagged_upgrades,
    count(*) FILTER (b.downgrade_flag) AS flagged_downgrades,
    sum(coalesce(b.mrr_amount, 0) - coalesce(a.mrr_amount, 0))::DECIMAL(18, 2) AS mrr_change
FROM numbered AS a
JOIN numbered AS b ON b.account_id = a.account_id AND b.n = a.n + 1
GROUP BY ALL
