-- uses: paired_readings
SELECT (SELECT count(sensorreadingtime) FROM trusted_steps) AS step_rows,
       (SELECT count("timestamp") FROM trusted_motion) AS motion_rows,
       (SELECT count(*) FROM paired_readings) AS estimated_pairs
