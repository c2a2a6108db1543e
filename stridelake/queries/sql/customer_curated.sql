-- uses: customer_trusted, accelerometer_trusted
SELECT DISTINCT c.* FROM customer_trusted c JOIN accelerometer_trusted m ON m."user" = c.email
