-- uses: stage_feature_usage
SELECT DISTINCT * FROM stage_feature_usage
