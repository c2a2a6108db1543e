-- uses: feed_values, feed_rows, customer_curated
WITH declared AS (
    SELECT 'customer' AS feed, column_name AS name FROM (DESCRIBE customer_landing)
    UNION ALL SELECT 'step_trainer', column_name FROM (DESCRIBE step_trainer_landing)
), new_keys AS (
    SELECT feed, name, min(run_no) AS added_in_run
    FROM feed_values JOIN feed_rows USING (feed, file_path, line_no) ANTI JOIN declared USING (feed, name)
    GROUP BY ALL
), trusted AS (
    FROM feed_rows WHERE feed = 'customer' AND sharewithresearchasofdate IS NOT NULL
    UNION ALL
    SELECT s.* FROM feed_rows s JOIN customer_curated USING (serialnumber) WHERE feed = 'step_trainer'
)
SELECT feed || '_trusted' AS table_name, name AS column_name, serialnumber, as_string AS column_value,
       count(*) AS row_count, added_in_run
FROM trusted JOIN new_keys USING (feed) LEFT JOIN feed_values USING (feed, file_path, line_no, name)
GROUP BY ALL
