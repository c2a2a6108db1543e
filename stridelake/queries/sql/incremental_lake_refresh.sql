-- uses: added_motion, added_steps
SELECT s.* EXCLUDE (run_no), m."user", m.x, m.y, m.z, greatest(s.run_no, m.run_no) AS run_no
FROM added_steps s JOIN added_motion m ON s.sensorreadingtime = m."timestamp"
