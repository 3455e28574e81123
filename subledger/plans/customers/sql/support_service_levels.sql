-- uses: numbered_tickets
SELECT submitted_month, priority, tickets, escalated,
    sorted_hours[(len(sorted_hours) + 1) // 2] AS median_hours,
    sorted_hours[(len(sorted_hours) * 9 + 9) // 10] AS p90_hours,
    mean_response_minutes, mean_satisfaction
FROM (
    SELECT date_trunc('month', submitted_at)::DATE AS submitted_month, priority,
        count(*) AS tickets, count(*) FILTER (escalation_flag) AS escalated,
        list(resolution_time_hours ORDER BY resolution_time_hours)
            FILTER (isfinite(resolution_time_hours) AND resolution_time_hours >= 0) AS sorted_hours,
        avg(first_response_time_minutes)
            FILTER (first_response_time_minutes >= 0) AS mean_response_minutes,
        avg(satisfaction_score) FILTER (satisfaction_score BETWEEN 1 AND 5) AS mean_satisfaction
    FROM numbered_tickets
    WHERE copy_number = 1 AND submitted_at IS NOT NULL
    GROUP BY ALL
)
