-- uses: stage_subscriptions
WITH ages AS (
    SELECT plan_tier, (least(end_date, DATE '2024-12-31') - start_date + 1)::INT AS age_days,
        end_date <= DATE '2024-12-31' AS has_ended
    FROM stage_subscriptions
    WHERE is_trial IS NOT TRUE AND start_date <= DATE '2024-12-31'
        AND (end_date IS NULL OR end_date >= start_date)
), steps AS (
    SELECT plan_tier, age_days,
        (
            SELECT count(*) FROM ages AS a
            WHERE a.plan_tier IS NOT DISTINCT FROM e.plan_tier AND a.age_days >= e.age_days
        ) AS at_risk,
        count(*) AS ended
    FROM ages AS e
    WHERE has_ended
    GROUP BY plan_tier, age_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_tier ORDER BY age_days) AS survival
FROM steps
