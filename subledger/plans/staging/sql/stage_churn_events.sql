SELECT * REPLACE (
    CASE WHEN regexp_full_match(churn_date, '\d{4}-\d\d-\d\d') AND churn_date >= '0001'
        THEN try_cast(churn_date AS DATE) END AS churn_date)
FROM churn_events
