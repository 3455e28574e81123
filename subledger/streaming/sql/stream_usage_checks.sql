-- uses: loaded_usage
SELECT load_date, count(*) AS usage_rows,
    count(*) FILTER (NOT keyed) AS null_key_rows,
    count(*) FILTER (keyed AND NOT dated) AS bad_date_rows,
    count(*) FILTER (keyed AND dated AND NOT known) AS unknown_rows,
    count(*) FILTER (keyed AND dated AND known) AS passed_rows,
    count(*) FILTER (keyed AND known AND load_date - usage_date > 3) AS late_rows
FROM (
    SELECT loaded_at::DATE AS load_date, usage_date,
        usage_id IS NOT NULL AND subscription_id IS NOT NULL AS keyed,
        usage_date IS NOT NULL AS dated,
        subscription_id IN (SELECT subscription_id FROM subscriptions) AS known
    FROM loaded_usage
)
GROUP BY ALL
