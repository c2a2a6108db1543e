-- uses: customers_by_run
SELECT * EXCLUDE (run_no) FROM customers_by_run
