-- uses: trusted_steps, trusted_motion
SELECT * EXCLUDE ("timestamp") FROM trusted_steps JOIN trusted_motion ON sensorreadingtime = "timestamp"
