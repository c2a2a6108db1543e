-- uses: trusted_customers, trusted_motion
SELECT DISTINCT * FROM trusted_customers WHERE email IN (SELECT "user" FROM trusted_motion)
