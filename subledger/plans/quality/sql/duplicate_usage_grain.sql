-- uses: stage_feature_usage
SELECT usage_id, subscription_id, count(*) AS row_count,
    count(*) FILTER (usage_date >= DATE '2024-12-29') AS recent_rows,
    recent_rows > 1 AS fails_recent
FROM stage_feature_usage
GROUP BY usage_id, subscription_id
HAVING row_count > 1
