-- uses: step_trainer_trusted, accelerometer_trusted
SELECT * EXCLUDE ("timestamp") FROM step_trainer_trusted JOIN accelerometer_trusted ON sensorreadingtime = "timestamp"
