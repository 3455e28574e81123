-- uses: query_costs
SELECT row_number() OVER (ORDER BY sum(credit_microseconds) DESC, pattern)::INT AS place, pattern,
    count(*) AS queries, count(DISTINCT user_name) AS users,
    sum(credit_microseconds) / 3600e6 AS credits
FROM (
    SELECT *, query_text
        .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        .regexp_replace('[0-9]+', '?', 'g')
        .regexp_replace('[ \t\r\n]+', ' ', 'g')
        .trim(' ') AS pattern
    FROM query_costs
    WHERE query_text IS NOT NULL AND credits_per_hour IS NOT NULL AND end_time > start_time
)
GROUP BY pattern
QUALIFY place <= 20
