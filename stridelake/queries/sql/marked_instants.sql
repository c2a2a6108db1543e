-- The valid instants of consenting customers' trainers, and whether each is a step.
-- uses: trusted_customers
WITH instants AS (
    SELECT serialnumber, sensorreadingtime AS instant, min(distancefromobject) AS distance
    FROM step_trainer_landing
    WHERE sensorreadingtime IS NOT NULL AND distancefromobject BETWEEN 0 AND 8189
      AND serialnumber IN (SELECT serialnumber FROM trusted_customers)
    GROUP BY ALL
)
SELECT *, distance < 150 AND lag(distance) OVER w >= 150 AND instant::HUGEINT - lag(instant) OVER w <= 1000 AS is_step
FROM instants WINDOW w AS (PARTITION BY serialnumber ORDER BY instant)
