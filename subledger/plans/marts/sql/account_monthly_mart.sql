-- uses: known_dates, usage_by_month, refund_by_account_month
WITH months AS (
    SELECT DISTINCT date_trunc('month', cl_date)::DATE AS cal_month
    FROM calendar
    WHERE last_day(cl_date) >= (SELECT min(start_date) FROM stage_subscriptions)
        AND cal_month <= (SELECT max(closing) FROM known_dates)
), contributions AS (
    SELECT s.account_id, m.cal_month, u.usage_count, r.churn_rows,
        if(s.start_date <= last_day(m.cal_month) AND (m.cal_month > s.end_date) IS NOT TRUE,
            coalesce(s.mrr_amount, 0), 0) AS price,
        if(count(r.churn_rows) OVER earlier > 0, 0, price)
            - coalesce(r.refund_amount_usd, 0) AS earned,
        s.start_date BETWEEN m.cal_month AND last_day(m.cal_month) AS starts
    FROM stage_subscriptions AS s
    JOIN months AS m ON s.account_id IS NOT NULL
    LEFT JOIN refund_by_account_month AS r ON r.account_id = s.account_id
        AND r.churn_month = m.cal_month AND s.start_date <= last_day(r.churn_month)
    LEFT JOIN usage_by_month AS u ON u.subscription_id = s.subscription_id
        AND u.usage_month = m.cal_month AND s.start_date <= last_day(u.usage_month)
    WINDOW earlier AS (PARTITION BY s.subscription_id ORDER BY m.cal_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), sums AS (
    SELECT account_id, cal_month,
        sum(price)::DECIMAL(18, 2) AS mrr_amount,
        sum(earned)::DECIMAL(18, 2) AS act_month_usd,
        coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
        bool_or(starts IS TRUE)::INT AS is_started,
        (count(churn_rows) > 0)::INT AS is_churned
    FROM contributions
    GROUP BY ALL
), histories AS (
    SELECT *, list(act_month_usd) OVER (PARTITION BY account_id ORDER BY cal_month) AS paid
    FROM sums
    WHERE account_id IN (
        SELECT account_id FROM sums GROUP BY 1 HAVING least(sum(mrr_amount), sum(act_month_usd)) > 0
    )
)
SELECT * EXCLUDE (paid),
    CASE
        WHEN list_max(paid) = 0 THEN 'Before Activate'
        WHEN paid[-1] <> 0 AND len([x FOR x IN paid IF x <> 0]) = 1 THEN 'First Payment'
        WHEN paid[-1] <> 0 AND paid[-1] = paid[-2] THEN 'Retain'
        WHEN paid[-1] = 0 AND paid[-2] > 0 THEN 'Stop Paying'
        WHEN paid[-1] <> 0 AND paid[-2] = 0 THEN 'Reactivate'
        WHEN paid[-1] > paid[-2] THEN 'Expansion'
        WHEN paid[-1] < paid[-2] THEN 'Contraction'
        ELSE 'Suspended'
    END AS payment_status
FROM histories
