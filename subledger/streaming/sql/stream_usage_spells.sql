-- uses: stage_feature_usage
WITH used AS (
    SELECT subscription_id, usage_date, count(*) AS day_rows, sum(usage_count) AS volume,
        usage_date - lag(usage_date) OVER (PARTITION BY subscription_id ORDER BY usage_date) AS gap
    FROM stage_feature_usage
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY subscription_id, usage_date
)
SELECT subscription_id, min(usage_date) AS first_date, max(usage_date) AS last_date,
    sum(day_rows)::BIGINT AS usage_rows, coalesce(sum(volume), 0)::BIGINT AS usage_count
FROM (
    SELECT *, count(*) FILTER (gap > 14)
        OVER (PARTITION BY subscription_id ORDER BY usage_date) AS spell
    FROM used
)
GROUP BY subscription_id, spell
