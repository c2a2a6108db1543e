-- uses: steps_by_run
SELECT * EXCLUDE (run_no) FROM steps_by_run
