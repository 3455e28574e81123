-- uses: loaded_usage
SELECT usage_month, usage_rows, late_rows,
    delays[(usage_rows * 990 + 999) // 1000] AS p99_days,
    delays[(usage_rows * 999 + 999) // 1000] AS p999_days,
    delays[-1] AS max_days
FROM (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, count(*) AS usage_rows,
        count(*) FILTER (loaded_at::DATE - usage_date > 3) AS late_rows,
        list_sort(list((loaded_at::DATE - usage_date)::INT)) AS delays
    FROM loaded_usage
    WHERE usage_date IS NOT NULL
    GROUP BY ALL
)
