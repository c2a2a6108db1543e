-- uses: machine_learning_curated
SELECT 'customer_trusted' AS table_name, 1 AS job_no, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
       10 AS column_count
FROM customer_trusted t
UNION ALL SELECT 'accelerometer_trusted', 2, count(*), count(DISTINCT t), 5 FROM accelerometer_trusted t
UNION ALL SELECT 'customer_curated', 3, count(*), count(DISTINCT t), 10 FROM customer_curated t
UNION ALL SELECT 'step_trainer_trusted', 4, count(*), count(DISTINCT t), 3 FROM step_trainer_trusted t
UNION ALL SELECT 'machine_learning_curated', 5, count(*), count(DISTINCT t), 7 FROM machine_learning_curated t
