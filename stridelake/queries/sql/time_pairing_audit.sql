-- uses: paired_readings
WITH events (kind, instant, flagged) AS (
    SELECT 'step', sensorreadingtime, NOT EXISTS (FROM trusted_motion WHERE "timestamp" = sensorreadingtime)
    FROM trusted_steps
    UNION ALL
    SELECT 'motion', "timestamp", NOT EXISTS (FROM trusted_steps WHERE "timestamp" = sensorreadingtime)
    FROM trusted_motion
    UNION ALL
    SELECT 'pair', sensorreadingtime,
           NOT EXISTS (FROM trusted_customers c WHERE c.email = p."user" AND c.serialnumber = p.serialnumber)
    FROM paired_readings p
)
SELECT instant // 86400000 - (instant % 86400000 < 0)::INTEGER AS day,
       count(*) FILTER (kind = 'step') AS step_rows,
       count(*) FILTER (kind = 'motion') AS motion_rows,
       count(*) FILTER (kind = 'step' AND flagged) AS unpaired_step_rows,
       count(*) FILTER (kind = 'motion' AND flagged) AS unpaired_motion_rows,
       count(*) FILTER (kind = 'pair') AS pairs,
       count(*) FILTER (kind = 'pair' AND flagged) AS stranger_pairs
FROM events WHERE instant IS NOT NULL GROUP BY ALL
