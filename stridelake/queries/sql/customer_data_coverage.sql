-- uses: trusted_customers
WITH owned AS (SELECT DISTINCT email, serialnumber FROM trusted_customers WHERE email IS NOT NULL)
SELECT email,
       count(DISTINCT o.serialnumber) AS serials,
       (SELECT count(*) FROM accelerometer_landing WHERE "user" = email) AS motion_rows,
       count(s.serialnumber) AS step_rows,
       (SELECT max("timestamp") FROM accelerometer_landing WHERE "user" = email) AS last_motion_time,
       max(sensorreadingtime) AS last_step_time
FROM owned o LEFT JOIN step_trainer_landing s ON o.serialnumber = s.serialnumber
GROUP BY email
