-- uses: account_monthly_mart, audited_days
SELECT m.account_id, m.cal_month,
    if(m.act_month_usd > 0, 'paid_not_served', 'served_not_paid') AS finding,
    m.act_month_usd, m.payment_status,
    count(*) FILTER (d.usage_status = 'Correct') AS correct_days,
    count(*) FILTER (d.is_used = 1) AS used_days
FROM account_monthly_mart AS m
LEFT JOIN audited_days AS d
    ON d.account_id = m.account_id AND date_trunc('month', d.cl_date)::DATE = m.cal_month
WHERE m.cal_month >= DATE '2023-01-01'
GROUP BY m.account_id, m.cal_month, m.act_month_usd, m.payment_status
HAVING if(m.act_month_usd > 0, correct_days = 0, used_days > 0)
