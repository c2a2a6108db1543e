-- uses: steps_by_run, added_curated
SELECT s.* REPLACE (greatest(s.run_no, c.run_no) AS run_no) FROM steps_by_run s JOIN added_curated c USING (serialnumber)
