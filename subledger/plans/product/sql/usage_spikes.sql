-- uses: stage_feature_usage
WITH used AS (
    SELECT subscription_id, usage_date, coalesce(sum(usage_count), 0) AS volume
    FROM stage_feature_usage GROUP BY ALL
)
SELECT d.subscription_id, d.usage_date, d.volume::BIGINT AS day_count,
    count(*)::INT AS baseline_days, avg(b.volume) AS baseline_mean
FROM used AS d
JOIN used AS b ON b.subscription_id = d.subscription_id
    AND b.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1
GROUP BY d.subscription_id, d.usage_date, d.volume
HAVING count(*) >= 5 AND sum(b.volume) > 0 AND d.volume * count(*) > 5 * sum(b.volume)
