-- uses: term_months
WITH invoices AS (
    SELECT cal_month, coalesce(arr_amount, 0)::DECIMAL(30, 2) AS price,
        coalesce(end_date, 'infinity') AS ends,
        (start_date + to_years(n::INT))::DATE AS issued,
        (start_date + to_years(n::INT + 1))::DATE AS expires
    FROM (
        SELECT *, unnest(range(date_diff('year', start_date, cal_month) + 1)) AS n
        FROM term_months
        WHERE lower(billing_frequency) = 'annual'
    )
    WHERE issued <= least(ends, last_day(cal_month))
), days_left AS (
    SELECT *, 365 * 366 // (expires - issued) AS weight,
        greatest(expires - greatest(issued, cal_month), 0) AS at_first,
        if(ends > last_day(cal_month), greatest(expires - last_day(cal_month) - 1, 0), 0) AS at_last
    FROM invoices
)
SELECT cal_month, count(*) FILTER (issued >= cal_month) AS invoices,
    sum(if(issued >= cal_month, price, 0))::DECIMAL(18, 2) AS invoiced_usd,
    sum(price * ((at_first - at_last) * weight)::INT)::DOUBLE / (365 * 366) AS earned_usd,
    sum(price * (at_last * weight)::INT)::DOUBLE / (365 * 366) AS deferred_usd
FROM days_left
GROUP BY cal_month
