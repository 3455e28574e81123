SELECT * REPLACE (
    CASE WHEN regexp_full_match(usage_date, '\d{4}-\d\d-\d\d') AND usage_date >= '0001'
        THEN try_cast(usage_date AS DATE) END AS usage_date)
FROM feature_usage
