WITH entries AS (
    SELECT *,
        coalesce(lag(op) OVER feed <> 'D',
            subscription_id IN (SELECT subscription_id FROM subscriptions)) AS existed,
        lag(changed_at) OVER feed AS changed_before
    FROM (SELECT *, count(*) AS copies FROM subscription_changes GROUP BY ALL)
    WINDOW feed AS (PARTITION BY subscription_id ORDER BY change_id)
)
SELECT changed_at::DATE AS change_date, count(*) AS changes,
    count(*) FILTER (op = 'I') AS inserts,
    count(*) FILTER (op = 'U') AS updates,
    count(*) FILTER (op = 'D') AS deletes,
    (sum(copies) - count(*))::BIGINT AS repeats,
    count(*) FILTER (op = 'I' AND existed) AS already_present,
    count(*) FILTER (op <> 'I' AND NOT existed) AS not_present,
    count(*) FILTER (changed_at < changed_before) AS back_in_time
FROM entries
GROUP BY ALL
