-- Refunds and usage are joined as maps while a subscription is one row; months are expanded last.
WITH span AS (
    SELECT struct(min(first_day) AS first_day, max(last_day) AS last_day) AS span
    FROM (
        SELECT usage_date AS first_day, usage_date AS last_day FROM {schema}.feature_usage
        UNION ALL
        SELECT start_date, end_date FROM {schema}.subscriptions
    )
), observed AS (
    SELECT collect_set(trunc(cl_date, 'month')) AS months
    FROM (SELECT cl_date, (SELECT span FROM span) AS span FROM {schema}.calendar)
    WHERE cl_date BETWEEN span.first_day AND span.last_day
), churn AS (
    -- With a shuffle of its own on either side, Spark can split the join for a large account.
    SELECT /*+ REBALANCE */ account_id,
        map_from_entries(collect_list(struct(churn_month, refund))) AS refunds
    FROM (
        SELECT account_id, trunc(churn_date, 'month') AS churn_month,
            sum(refund_amount_usd) AS refund
        FROM {schema}.churn_events
        WHERE churn_date IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY account_id
), used AS (
    SELECT subscription_id,
        map_from_entries(collect_list(struct(usage_month, usage_count))) AS counts
    FROM {schema}.usage_by_month
    WHERE usage_month IS NOT NULL
    GROUP BY subscription_id
), terms AS (
    SELECT *, trunc(start_date, 'month') AS start_month, (SELECT months FROM observed) AS months
    FROM {schema}.subscriptions
    LEFT JOIN churn USING (account_id)
    LEFT JOIN used USING (subscription_id)
), churned_terms AS (
    SELECT *,
        array_min(
            filter(map_keys(refunds), m -> m >= start_month AND array_contains(months, m))
        ) AS first_churn
    FROM terms
), expanded AS (
    SELECT *,
        if(month_trunc > end_date, 0, coalesce(mrr_amount, 0)) AS billed,
        coalesce(try_element_at(refunds, month_trunc), 0) AS refund
    FROM churned_terms
    -- Without OUTER, Spark would copy the expression for the months into a filter at the scan.
    LATERAL VIEW OUTER explode(months) AS month_trunc
    WHERE month_trunc >= start_month
)
SELECT subscription_id, account_id, month_trunc, start_date,
    coalesce(end_date, DATE '{open_end}') AS end_date,
    if(month_trunc >= first_churn, 1, 0) AS churn_flg,
    CAST(billed AS DECIMAL(18, 2)) AS mrr_amount,
    CAST(refund AS DECIMAL(18, 2)) AS refund_amount_usd,
    coalesce(try_element_at(counts, month_trunc), 0) AS usage_count,
    if(map_contains_key(refunds, month_trunc), 1, 0) AS is_churned,
    if(month_trunc = trunc(start_date, 'month'), 1, 0) AS is_started,
    CAST(if(month_trunc > first_churn, 0, billed) - refund AS DECIMAL(18, 2)) AS act_month_usd
FROM expanded
