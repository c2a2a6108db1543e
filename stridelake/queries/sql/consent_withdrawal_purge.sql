-- uses: current_customers, lake_resume_after_stop
WITH trusted AS (
    FROM trusted_customers ANTI JOIN (FROM current_customers WHERE sharewithresearchasofdate IS NULL) USING (email)
), motion AS (
    SELECT m.* FROM accelerometer_landing m JOIN trusted c ON m."user" = c.email
), curated AS (
    SELECT DISTINCT * FROM trusted WHERE email IN (SELECT "user" FROM motion)
), steps AS (
    SELECT s.* FROM step_trainer_landing s JOIN curated USING (serialnumber)
), purged (table_name, rows_after) AS (
    SELECT 'customer_trusted', count(*) FROM trusted
    UNION ALL SELECT 'accelerometer_trusted', count(*) FROM motion
    UNION ALL SELECT 'customer_curated', count(*) FROM curated
    UNION ALL SELECT 'step_trainer_trusted', count(*) FROM steps
    UNION ALL SELECT 'machine_learning_curated', count(*) FROM steps JOIN motion ON sensorreadingtime = "timestamp"
)
SELECT table_name, row_count AS rows_before, rows_after, row_count - rows_after AS rows_removed
FROM lake_resume_after_stop JOIN purged USING (table_name)
