-- uses: trusted_customers
WITH owners AS (
    SELECT DISTINCT email, serialnumber FROM trusted_customers
), own_motion AS (
    SELECT serialnumber, m.* FROM accelerometer_landing m JOIN owners ON m."user" = email
), step_times AS (
    SELECT DISTINCT serialnumber, sensorreadingtime::HUGEINT AS step_time
    FROM step_trainer_landing WHERE sensorreadingtime IS NOT NULL
), best_shifts AS (
    SELECT serialnumber, (step_time - "timestamp")::INTEGER AS shift, count(DISTINCT step_time) AS matches
    FROM step_times JOIN own_motion USING (serialnumber)
    WHERE abs(step_time - "timestamp") <= 500
    GROUP BY serialnumber, shift
    QUALIFY row_number() OVER (PARTITION BY serialnumber ORDER BY matches DESC, abs(shift), shift) = 1
)
SELECT s.*, m."user", x, y, z, shift AS offset_ms, matches AS matches_at_offset,
       (SELECT count(*) FROM step_times t WHERE t.serialnumber = s.serialnumber) AS step_instants
FROM step_trainer_landing s
JOIN best_shifts b ON b.serialnumber = s.serialnumber
JOIN own_motion m ON m.serialnumber = s.serialnumber AND m."timestamp" = sensorreadingtime::HUGEINT - shift
