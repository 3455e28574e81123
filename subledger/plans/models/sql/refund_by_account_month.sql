-- uses: stage_churn_events
SELECT account_id, date_trunc('month', churn_date)::DATE AS churn_month, count(*) AS churn_rows,
    sum(refund_amount_usd)::DECIMAL(18, 2) AS refund_amount_usd
FROM stage_churn_events
GROUP BY ALL
