SELECT * REPLACE (
    CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND submitted_at >= '0001' THEN try_cast(submitted_at AS TIMESTAMP) END::DATE
        AS submitted_at,
    CASE WHEN regexp_full_match(closed_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND closed_at >= '0001' THEN try_cast(closed_at AS TIMESTAMP) END AS closed_at),
    row_number() OVER (PARTITION BY delivered) AS copy_number
FROM support_tickets AS delivered
