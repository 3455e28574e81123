-- uses: stage_subscriptions, stage_accounts
SELECT subscription_id, rule, account_id, mrr_amount
FROM (
    SELECT s.subscription_id, s.account_id, s.mrr_amount,
        s.start_date IS NULL AS no_start,
        s.end_date < s.start_date AS end_before_start,
        s.mrr_amount < 0 AS negative_mrr,
        s.arr_amount <> 12 * s.mrr_amount::DECIMAL(30, 2) AS arr_mismatch,
        s.is_trial AND s.mrr_amount > 0 AS paid_trial,
        s.churn_flag AND s.end_date IS NULL AS churned_but_open,
        a.account_id IS NULL AS unknown_account,
        s.start_date < a.signup_date AS before_signup
    FROM stage_subscriptions AS s
    LEFT JOIN stage_accounts AS a ON a.account_id = s.account_id
) UNPIVOT (broken FOR rule IN (no_start, end_before_start, negative_mrr, arr_mismatch, paid_trial,
    churned_but_open, unknown_account, before_signup))
WHERE broken
