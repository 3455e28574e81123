SELECT * REPLACE (
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
        THEN try_cast(start_date AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
        THEN try_cast(end_date AS DATE) END AS end_date),
    row_number() OVER (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST) AS state_number,
    lead(changed_at) OVER (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST) AS ended_at
FROM (SELECT DISTINCT * FROM subscription_changes UNION ALL BY NAME FROM subscriptions)
