-- uses: stage_subscriptions
WITH RECURSIVE links AS MATERIALIZED (
    SELECT s.subscription_id, s.start_date,
        first(p.subscription_id ORDER BY p.end_date DESC, p.subscription_id) AS previous_id
    FROM stage_subscriptions AS s
    LEFT JOIN stage_subscriptions AS p ON p.account_id = s.account_id
        AND p.start_date <= p.end_date AND p.end_date BETWEEN s.start_date - 31 AND s.start_date - 1
    GROUP BY ALL
), chains AS (
    SELECT subscription_id, previous_id, subscription_id AS root_id, 0 AS renewals,
        start_date AS chain_start
    FROM links WHERE previous_id IS NULL
    UNION ALL
    SELECT l.subscription_id, l.previous_id, c.root_id, c.renewals + 1, c.chain_start
    FROM chains AS c JOIN links AS l ON l.previous_id = c.subscription_id
)
SELECT * FROM chains
