WITH instants AS (
    SELECT serialnumber, sensorreadingtime AS instant, min(distancefromobject) AS distance
    FROM step_trainer_landing
    WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL AND distancefromobject IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY serialnumber ORDER BY instant)
            - row_number() OVER (PARTITION BY serialnumber, distance ORDER BY instant) AS island
    FROM instants
)
SELECT serialnumber, min(instant) AS run_start, max(instant) AS run_end, distance AS distancefromobject,
       count(*) AS instants
FROM islands GROUP BY serialnumber, distance, island HAVING count(*) >= 10
