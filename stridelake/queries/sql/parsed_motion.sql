-- uses: motion_by_run
SELECT * EXCLUDE (run_no) FROM motion_by_run
