-- uses: known_dates
SELECT date_trunc('month', cl_date)::DATE AS month_trunc, count(*)::INT AS days_in_range,
    min_date, max_date
FROM calendar
JOIN (SELECT min(opening) AS min_date, max(closing) AS max_date FROM known_dates)
    ON cl_date BETWEEN min_date AND max_date
GROUP BY ALL
