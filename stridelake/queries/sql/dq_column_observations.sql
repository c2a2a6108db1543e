-- Each table is joined to one empty row, so that its columns are listed even if it has no rows.
-- uses: paired_readings
WITH cells AS (
    SELECT 'customer_trusted' AS table_name, * FROM (UNPIVOT (
        SELECT present,
               {'text': COLUMNS(t.* EXCLUDE present)::VARCHAR, 'sql_type': typeof(COLUMNS(t.* EXCLUDE present))}
        FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM trusted_customers) t ON true
    ) ON COLUMNS(* EXCLUDE present) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'accelerometer_trusted' AS table_name, * FROM (UNPIVOT (
        SELECT present,
               {'text': COLUMNS(t.* EXCLUDE present)::VARCHAR, 'sql_type': typeof(COLUMNS(t.* EXCLUDE present))}
        FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM trusted_motion) t ON true
    ) ON COLUMNS(* EXCLUDE present) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'customer_curated' AS table_name, * FROM (UNPIVOT (
        SELECT present,
               {'text': COLUMNS(t.* EXCLUDE present)::VARCHAR, 'sql_type': typeof(COLUMNS(t.* EXCLUDE present))}
        FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM curated_customers) t ON true
    ) ON COLUMNS(* EXCLUDE present) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'step_trainer_trusted' AS table_name, * FROM (UNPIVOT (
        SELECT present,
               {'text': COLUMNS(t.* EXCLUDE present)::VARCHAR, 'sql_type': typeof(COLUMNS(t.* EXCLUDE present))}
        FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM trusted_steps) t ON true
    ) ON COLUMNS(* EXCLUDE present) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'machine_learning_curated' AS table_name, * FROM (UNPIVOT (
        SELECT present,
               {'text': COLUMNS(t.* EXCLUDE present)::VARCHAR, 'sql_type': typeof(COLUMNS(t.* EXCLUDE present))}
        FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM paired_readings) t ON true
    ) ON COLUMNS(* EXCLUDE present) INTO NAME column_name VALUE cell)
), sized AS (
    SELECT *, CASE cell.sql_type WHEN 'VARCHAR' THEN length(cell.text)::DOUBLE
                                 WHEN 'FLOAT' THEN cell.text::FLOAT::DOUBLE ELSE cell.text::DOUBLE END AS size
    FROM cells
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(size) AS null_count,
       count(DISTINCT CASE WHEN cell.sql_type = 'FLOAT' AND size = 0 THEN '0' ELSE cell.text END) AS distinct_count,
       min(size) FILTER (isfinite(size)) AS min_value, max(size) FILTER (isfinite(size)) AS max_value
FROM sized GROUP BY ALL
