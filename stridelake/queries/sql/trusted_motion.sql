-- uses: trusted_customers
SELECT m.* FROM accelerometer_landing m JOIN trusted_customers c ON m."user" = c.email
