-- uses: loaded_usage
SELECT subscription_id, date_trunc('month', usage_date)::DATE AS usage_month,
    sum(usage_count)::BIGINT AS usage_count, count(*) AS usage_rows,
    max(loaded_at) AS last_loaded_at
FROM loaded_usage
GROUP BY ALL
