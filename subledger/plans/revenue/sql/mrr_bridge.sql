-- uses: stage_subscriptions
WITH positions AS (
    SELECT cal_month, account_id,
        sum(if(cal_month - 1 BETWEEN start_date AND ends, mrr_amount, 0)) AS was,
        sum(if(last_day(cal_month) BETWEEN start_date AND ends, mrr_amount, 0)) AS now,
        bool_or(start_date < cal_month AND last_day(start_date) <= ends) AS paid_before
    FROM (SELECT DISTINCT date_trunc('month', cl_date)::DATE AS cal_month FROM calendar)
    LEFT JOIN (SELECT *, coalesce(end_date, 'infinity') AS ends FROM stage_subscriptions)
        ON mrr_amount > 0 AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT cal_month,
    sum(was)::DECIMAL(18, 2) AS opening_usd,
    sum(if(was = 0 AND NOT paid_before, now, 0))::DECIMAL(18, 2) AS new_usd,
    sum(if(was = 0 AND paid_before, now, 0))::DECIMAL(18, 2) AS returned_usd,
    sum(if(was > 0 AND now > was, now - was, 0))::DECIMAL(18, 2) AS expansion_usd,
    sum(if(now > 0 AND now < was, now - was, 0))::DECIMAL(18, 2) AS contraction_usd,
    sum(if(now = 0, -was, 0))::DECIMAL(18, 2) AS lost_usd,
    sum(now)::DECIMAL(18, 2) AS closing_usd
FROM positions
GROUP BY cal_month
