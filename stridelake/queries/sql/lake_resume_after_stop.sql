-- uses: paired_readings
SELECT 'customer_trusted' AS table_name, 1 AS committed_by, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM trusted_customers t
UNION ALL SELECT 'accelerometer_trusted', 1, count(*), count(DISTINCT t) FROM trusted_motion t
UNION ALL SELECT 'customer_curated', 1, count(*), count(DISTINCT t) FROM curated_customers t
UNION ALL SELECT 'step_trainer_trusted', 2, count(*), count(DISTINCT t) FROM trusted_steps t
UNION ALL SELECT 'machine_learning_curated', 2, count(*), count(DISTINCT t) FROM paired_readings t
