WITH step_times AS (
    SELECT DISTINCT serialnumber, sensorreadingtime::HUGEINT AS step_time FROM step_trainer_landing
    WHERE sensorreadingtime IS NOT NULL
), phone_times AS (
    SELECT DISTINCT serialnumber, "timestamp"::HUGEINT AS phone_time FROM accelerometer_landing
    JOIN customer_landing ON email = "user"
), votes AS (
    SELECT serialnumber, step_time - phone_time AS shift, count(*) AS matches
    FROM step_times JOIN phone_times USING (serialnumber)
    WHERE phone_time BETWEEN step_time - 500 AND step_time + 500 GROUP BY ALL
)
SELECT serialnumber, shift::INTEGER AS offset_ms, matches AS matches_at_offset,
       max(CASE WHEN shift = 0 THEN matches ELSE 0 END) OVER (PARTITION BY serialnumber) AS matches_at_zero,
       (SELECT count(*) FROM step_times s WHERE s.serialnumber = votes.serialnumber) AS step_instants
FROM votes
QUALIFY row_number() OVER (PARTITION BY serialnumber ORDER BY matches DESC, abs(shift), shift) = 1
