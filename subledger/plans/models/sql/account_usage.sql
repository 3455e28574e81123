-- uses: stage_feature_usage
SELECT s.account_id, u.*
FROM stage_feature_usage AS u
JOIN subscriptions AS s USING (subscription_id)
WHERE s.account_id IS NOT NULL
