WITH likely AS (
    SELECT serialnumber, "user" AS likely_user, count(DISTINCT sensorreadingtime) AS shared_instants
    FROM step_trainer_landing JOIN accelerometer_landing ON sensorreadingtime = "timestamp"
    WHERE serialnumber IS NOT NULL AND "user" IN (SELECT email FROM customer_landing)
    GROUP BY serialnumber, "user"
    QUALIFY row_number() OVER (PARTITION BY serialnumber ORDER BY shared_instants DESC, likely_user) = 1
)
SELECT *,
       (SELECT count(DISTINCT sensorreadingtime) FROM step_trainer_landing s WHERE s.serialnumber = l.serialnumber)
           AS serial_instants,
       EXISTS (FROM customer_landing c WHERE c.serialnumber = l.serialnumber AND email = likely_user) AS on_record
FROM likely l
