-- uses: query_costs
SELECT user_name, query_type, count(*) AS queries, sum(credit_microseconds) / 3600e6 AS credits,
    sum(if(execution_status = 'FAILED', credit_microseconds, 0)) / 3600e6 AS failed_credits,
    sum(credit_microseconds) / nullif(sum(sum(credit_microseconds)) OVER (), 0) AS credit_share,
    rank() OVER (ORDER BY sum(credit_microseconds) DESC) AS cost_rank
FROM query_costs
GROUP BY user_name, query_type
