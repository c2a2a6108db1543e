WITH sent (feed, sender, instant) AS (
    SELECT 'accelerometer', "user", "timestamp" FROM accelerometer_landing
    UNION ALL SELECT 'step_trainer', serialnumber, sensorreadingtime FROM step_trainer_landing
), known (feed, sender) AS (
    SELECT 'accelerometer', email FROM customer_landing UNION SELECT 'step_trainer', serialnumber FROM customer_landing
), unknown AS (
    SELECT feed, sender, count(*) AS readings, min(instant) AS first_time, max(instant) AS last_time
    FROM sent ANTI JOIN known USING (feed, sender) WHERE sender IS NOT NULL GROUP BY ALL
)
SELECT u.*, min(k.sender) AS near_match
FROM unknown u LEFT JOIN known k
  ON u.feed = k.feed
 AND translate(trim(u.sender, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(k.sender, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
