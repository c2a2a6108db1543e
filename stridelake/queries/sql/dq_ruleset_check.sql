WITH judged (rule, table_name, fails) AS (
    SELECT 'email_complete', 'customer_landing', email IS NULL FROM customer_landing
    UNION ALL
    SELECT 'email_unique', 'customer_landing', count(email) OVER (PARTITION BY email) > 1 FROM customer_landing
    UNION ALL
    SELECT 'serial_one_owner', 'customer_landing',
           serialnumber IS NOT NULL AND count(DISTINCT email) OVER (PARTITION BY serialnumber) > 1
    FROM customer_landing
    UNION ALL
    SELECT 'user_registered', 'accelerometer_landing', NOT EXISTS (FROM customer_landing c WHERE c.email = m."user")
    FROM accelerometer_landing m
    UNION ALL
    SELECT 'motion_key_unique', 'accelerometer_landing',
           "user" IS NOT NULL AND count("timestamp") OVER (PARTITION BY "user", "timestamp") > 1
    FROM accelerometer_landing
    UNION ALL
    SELECT 'serial_registered', 'step_trainer_landing',
           NOT EXISTS (FROM customer_landing c WHERE c.serialnumber = s.serialnumber)
    FROM step_trainer_landing s
    UNION ALL
    SELECT 'step_key_unique', 'step_trainer_landing',
           serialnumber IS NOT NULL AND count(sensorreadingtime) OVER (PARTITION BY serialnumber, sensorreadingtime) > 1
    FROM step_trainer_landing
), rules (rule, table_name) AS (
    VALUES ('email_complete', 'customer_landing'), ('email_unique', 'customer_landing'),
           ('serial_one_owner', 'customer_landing'),
           ('user_registered', 'accelerometer_landing'), ('motion_key_unique', 'accelerometer_landing'),
           ('serial_registered', 'step_trainer_landing'), ('step_key_unique', 'step_trainer_landing')
)
SELECT rule, table_name, count(fails) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       CASE WHEN failed_rows = 0 THEN 'Passed' ELSE 'Failed' END AS outcome
FROM rules LEFT JOIN judged USING (rule, table_name)
GROUP BY rule, table_name
