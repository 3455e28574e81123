-- uses: first_trials
SELECT date_trunc('month', trial_date)::DATE AS trial_month, referral_source, count(*) AS trials,
    count(days_to_pay) AS conversions, count(days_to_pay) / count(*) AS conversion_rate,
    avg(days_to_pay) AS mean_days
FROM first_trials
LEFT JOIN accounts USING (account_id)
GROUP BY ALL
