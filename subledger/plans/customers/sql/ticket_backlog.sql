-- uses: numbered_tickets
SELECT cl_date, count(*) FILTER (opened_on = cl_date) AS opened,
    count(*) FILTER (closed_on = cl_date) AS closed,
    count(*) FILTER (closed_on > cl_date) AS backlog,
    max(cl_date - opened_on) FILTER (closed_on > cl_date)::INT AS oldest_days
FROM calendar
LEFT JOIN (
    SELECT submitted_at AS opened_on, coalesce(closed_at::DATE, 'infinity') AS closed_on
    FROM numbered_tickets WHERE copy_number = 1
) ON cl_date BETWEEN opened_on AND closed_on
GROUP BY cl_date
