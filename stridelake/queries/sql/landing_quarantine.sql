-- uses: feed_lines, feed_values
WITH numeric_columns (feed, place, name, sql_type) AS (
    VALUES ('customer', 1, 'registrationdate', 'bigint'),
           ('customer', 2, 'lastupdatedate', 'bigint'),
           ('customer', 3, 'sharewithresearchasofdate', 'bigint'),
           ('customer', 4, 'sharewithpublicasofdate', 'bigint'),
           ('customer', 5, 'sharewithfriendsasofdate', 'bigint'),
           ('accelerometer', 1, 'timestamp', 'bigint'),
           ('accelerometer', 2, 'x', 'float'),
           ('accelerometer', 3, 'y', 'float'),
           ('accelerometer', 4, 'z', 'float'),
           ('step_trainer', 1, 'sensorreadingtime', 'bigint'),
           ('step_trainer', 2, 'distancefromobject', 'int')
), misfits AS (
    SELECT feed, file_path, line_no, string_agg(name, ',' ORDER BY place) AS misfit_columns
    FROM feed_values JOIN numeric_columns USING (feed, name)
    WHERE json_text <> 'null'
      AND CASE sql_type WHEN 'bigint' THEN as_bigint IS NULL WHEN 'int' THEN as_int IS NULL ELSE as_float IS NULL END
    GROUP BY ALL
)
SELECT feed, file_path, line_no, CASE WHEN is_object THEN 'misfit' ELSE 'broken' END AS reason, misfit_columns,
       json_line
FROM feed_lines LEFT JOIN misfits USING (feed, file_path, line_no)
WHERE misfit_columns IS NOT NULL OR NOT (is_object OR is_blank)
