-- uses: feed_rows
SELECT sensorreadingtime, serialnumber, distancefromobject, CASE WHEN run_no = 3 THEN batterylevel END AS batterylevel
FROM feed_rows WHERE feed = 'step_trainer'
