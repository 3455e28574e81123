-- uses: stage_subscriptions
SELECT s.*, cal_month
FROM stage_subscriptions AS s
JOIN (SELECT DISTINCT date_trunc('month', cl_date)::DATE AS cal_month FROM calendar)
    ON start_date <= last_day(cal_month) AND cal_month <= coalesce(end_date, 'infinity')
WHERE start_date <= coalesce(end_date, 'infinity')
