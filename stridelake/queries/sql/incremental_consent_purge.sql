-- After each run, a rebuild from all lines so far without the customers who are withdrawn by then.
-- uses: customers_by_run, motion_by_run, steps_by_run
WITH runs (run_no) AS (
    VALUES (1), (2), (3)
), customers AS (
    SELECT c.* REPLACE (r.run_no AS run_no) FROM customers_by_run c JOIN runs r ON c.run_no <= r.run_no
), withdrawn AS (
    SELECT run_no, email FROM customers
    QUALIFY rank() OVER (PARTITION BY run_no, email ORDER BY lastupdatedate DESC NULLS LAST) = 1
        AND sharewithresearchasofdate IS NULL
), trusted AS (
    FROM customers ANTI JOIN withdrawn USING (run_no, email) WHERE sharewithresearchasofdate IS NOT NULL
), motion AS (
    SELECT c.run_no, m."user", m."timestamp"
    FROM motion_by_run m JOIN trusted c ON m."user" = c.email AND m.run_no <= c.run_no
), curated AS (
    SELECT DISTINCT c.* FROM trusted c JOIN motion m ON m."user" = c.email AND m.run_no = c.run_no
), steps AS (
    SELECT c.run_no, s.serialnumber, s.sensorreadingtime
    FROM steps_by_run s JOIN curated c ON s.serialnumber = c.serialnumber AND s.run_no <= c.run_no
)
SELECT run_no, table_name, subject, count(*) AS row_count
FROM (
    SELECT run_no, 'customer_trusted' AS table_name, email AS subject FROM trusted
    UNION ALL SELECT run_no, 'accelerometer_trusted', "user" FROM motion
    UNION ALL SELECT run_no, 'customer_curated', email FROM curated
    UNION ALL SELECT run_no, 'step_trainer_trusted', serialnumber FROM steps
    UNION ALL SELECT s.run_no, 'machine_learning_curated', m."user"
    FROM steps s JOIN motion m ON s.sensorreadingtime = m."timestamp" AND s.run_no = m.run_no
)
GROUP BY ALL
