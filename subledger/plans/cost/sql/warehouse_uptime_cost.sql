WITH spans AS (
    SELECT DISTINCT warehouse_name, credits_per_hour, start_time AS up,
        end_time + INTERVAL 60 SECOND AS down
    FROM query_history
    WHERE credits_per_hour IS NOT NULL AND end_time > start_time
), marked AS (
    SELECT *, up > max(down) OVER (PARTITION BY warehouse_name, credits_per_hour ORDER BY up, down
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS resumes
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (resumes)
        OVER (PARTITION BY warehouse_name, credits_per_hour ORDER BY up, down) AS period_number
    FROM marked
), whole_periods AS (
    SELECT warehouse_name, credits_per_hour, period_number, min(up) AS up, max(down) AS down
    FROM numbered
    GROUP BY ALL
)
SELECT midnight::DATE AS cost_date, warehouse_name, credits_per_hour, count(*) AS periods,
    sum(epoch_us(least(down, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(up, midnight))) / 1e6
        AS up_seconds,
    up_seconds * credits_per_hour / 3600 AS credits
FROM (SELECT *, unnest(range(up::DATE::TIMESTAMP, down, INTERVAL 1 DAY)) AS midnight
    FROM whole_periods)
GROUP BY midnight, warehouse_name, credits_per_hour
