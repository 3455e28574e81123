-- uses: numbered_tickets
SELECT * EXCLUDE (copy_number) FROM numbered_tickets
