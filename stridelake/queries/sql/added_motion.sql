-- A row is added by the run that brings the last of the lines it depends on.
-- uses: motion_by_run, incremental_customer_trusted
SELECT m.* REPLACE (greatest(m.run_no, c.run_no) AS run_no)
FROM motion_by_run m JOIN incremental_customer_trusted c ON m."user" = c.email
