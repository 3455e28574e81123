-- uses: query_costs
SELECT midnight::DATE AS cost_date, warehouse_name, count(*) AS queries,
    sum(credits_per_hour::HUGEINT * (epoch_us(least(end_time, midnight + INTERVAL 1 DAY))
        - epoch_us(greatest(start_time, midnight)))) / 3600e6 AS credits,
    sum(credits) OVER (PARTITION BY midnight) AS day_credits
FROM (
    SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
    FROM query_costs
    WHERE credits_per_hour IS NOT NULL AND end_time > start_time
)
GROUP BY midnight, warehouse_name
