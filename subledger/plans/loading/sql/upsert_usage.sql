-- uses: loaded_usage
SELECT *
FROM loaded_usage
WHERE usage_id IS NOT NULL AND subscription_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY usage_id, subscription_id
    ORDER BY loaded_at DESC, usage_date DESC NULLS LAST, feature_name DESC NULLS LAST,
        usage_count DESC NULLS LAST, usage_duration_secs DESC NULLS LAST,
        error_count DESC NULLS LAST, is_beta_feature DESC NULLS LAST
)
