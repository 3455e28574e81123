SELECT year(d)::INT AS cl_year, month(d)::INT AS cl_month, day(d)::INT AS cl_day,
    d::DATE AS cl_date,
    EXISTS (
        FROM calendar AS c
        WHERE c.cl_date = d AND c.cl_year = year(d) AND c.cl_month = month(d) AND c.cl_day = day(d)
    ) AS in_source
FROM (SELECT unnest(generate_series(min(cl_date), max(cl_date), INTERVAL 1 DAY)) AS d FROM calendar)
