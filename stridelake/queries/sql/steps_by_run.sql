-- uses: feed_rows
SELECT sensorreadingtime, serialnumber, distancefromobject, run_no FROM feed_rows WHERE feed = 'step_trainer'
