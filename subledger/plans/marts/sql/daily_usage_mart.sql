-- uses: audited_days
SELECT * EXCLUDE (notices, copy_number)
FROM (SELECT *, unnest(range(greatest(notices, 1))) AS copy_number FROM audited_days)
