-- uses: term_months
SELECT cal_month, plan_tier, count(*) AS subscriptions,
    count(*) FILTER (days_in_force < month_days) AS part_month,
    sum(price)::DECIMAL(18, 2) AS whole_month_usd,
    sum(price * days_in_force)::DOUBLE / month_days AS prorated_usd,
    sum(price * (month_days - days_in_force))::DOUBLE / month_days AS overstated_usd
FROM (
    SELECT cal_month, plan_tier, coalesce(mrr_amount, 0) AS price,
        day(last_day(cal_month)) AS month_days,
        len([n FOR n IN range(month_days)
            IF cal_month + n::INT BETWEEN start_date AND coalesce(end_date, 'infinity')])
            AS days_in_force
    FROM term_months
)
GROUP BY cal_month, plan_tier, month_days
