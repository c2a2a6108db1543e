WITH marked AS (
    SELECT *, sensorreadingtime::HUGEINT
            - lag(sensorreadingtime) OVER (PARTITION BY serialnumber ORDER BY sensorreadingtime) AS gap
    FROM step_trainer_landing WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY serialnumber ORDER BY sensorreadingtime) AS session_no
    FROM marked
)
SELECT serialnumber, min(sensorreadingtime) AS session_start, max(sensorreadingtime) AS session_end,
       count(*) AS readings,
       min(distancefromobject) FILTER (distancefromobject BETWEEN 0 AND 8189) AS min_distance,
       max(distancefromobject) FILTER (distancefromobject BETWEEN 0 AND 8189) AS max_distance
FROM numbered GROUP BY serialnumber, session_no
