-- uses: motion_by_run, incremental_customer_trusted
SELECT c.* EXCLUDE (run_no), min(greatest(m.run_no, c.run_no)) AS run_no
FROM motion_by_run m JOIN incremental_customer_trusted c ON m."user" = c.email
GROUP BY ALL
