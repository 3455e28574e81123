SELECT subscription_id, account_id, month_trunc, start_date, end_date,
    is_churned, churn_flg, mrr_amount, refund_amount_usd, usage_count
FROM {schema}.actual_revenue
