-- uses: query_costs
SELECT date_trunc('hour', start_time) AS start_hour, user_name, count(*) AS queries,
    sum(credit_microseconds) / 3600e6 AS credits
FROM query_costs
GROUP BY ALL
