-- uses: trusted_customers
SELECT * EXCLUDE ("timestamp")
FROM step_trainer_landing s JOIN accelerometer_landing m ON sensorreadingtime = "timestamp"
WHERE EXISTS (FROM trusted_customers c WHERE c.email = m."user" AND c.serialnumber = s.serialnumber)
