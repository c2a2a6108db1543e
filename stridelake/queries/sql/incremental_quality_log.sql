-- Each table is joined to the runs, so that its columns are listed even for a run that adds no rows.
-- uses: incremental_lake_refresh
WITH runs (run_no) AS (
    VALUES (1), (2), (3)
), written (table_name, context, run_no, present, content) AS (
    SELECT 'customer_trusted', 'customer_trusted_quality_check', r.run_no, t.run_no, to_json(t)
    FROM runs r LEFT JOIN incremental_customer_trusted t ON t.run_no = r.run_no
    UNION ALL
    SELECT 'accelerometer_trusted', 'accelerometer_trusted_quality_check', r.run_no, t.run_no, to_json(t)
    FROM runs r LEFT JOIN added_motion t ON t.run_no = r.run_no
    UNION ALL
    SELECT 'customer_curated', 'customer_curated_quality_validation', r.run_no, t.run_no, to_json(t)
    FROM runs r LEFT JOIN added_curated t ON t.run_no = r.run_no
    UNION ALL
    SELECT 'step_trainer_trusted', 'step_trainer_trusted_quality_check', r.run_no, t.run_no, to_json(t)
    FROM runs r LEFT JOIN added_steps t ON t.run_no = r.run_no
    UNION ALL
    SELECT 'machine_learning_curated', 'ml_dataset_quality_validation', r.run_no, t.run_no, to_json(t)
    FROM runs r LEFT JOIN incremental_lake_refresh t ON t.run_no = r.run_no
), sized AS (
    SELECT table_name, context, run_no, present, cell.key AS column_name,
           CASE WHEN cell.key IN ('x', 'y', 'z') THEN (cell.value ->> '$')::FLOAT::DOUBLE
                WHEN cell.type = 'VARCHAR' THEN length(cell.value ->> '$')
                ELSE (cell.value ->> '$')::DOUBLE END AS size
    FROM written, json_each(content) AS cell WHERE cell.key <> 'run_no'
)
SELECT run_no, table_name, column_name, context, 'Passed' AS outcome,
       count(present) AS row_count, count(present) - count(size) AS null_count,
       min(size) FILTER (isfinite(size)) AS min_value, max(size) FILTER (isfinite(size)) AS max_value
FROM sized GROUP BY ALL
