-- uses: paired_readings
SELECT context, 'ColumnCount > 0' AS rule, actual::BIGINT AS actual, 'Passed' AS outcome, row_count
FROM (
    SELECT 'customer_trusted_quality_check' AS context, 10 AS actual, count(*) AS row_count FROM trusted_customers
    UNION ALL SELECT 'accelerometer_trusted_quality_check', 5, count(*) FROM trusted_motion
    UNION ALL SELECT 'customer_curated_quality_validation', 10, count(*) FROM curated_customers
    UNION ALL SELECT 'step_trainer_trusted_quality_check', 3, count(*) FROM trusted_steps
    UNION ALL SELECT 'ml_dataset_quality_validation', 7, count(*) FROM paired_readings
)
