-- uses: motion_by_run, incremental_customer_trusted
SELECT m.* FROM motion_by_run m JOIN incremental_customer_trusted c ON m."user" = c.email AND c.run_no <= m.run_no
