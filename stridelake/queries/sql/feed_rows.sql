-- One row per object with the columns of all feeds, and the fortnightly run that finds its line.
-- uses: feed_lines, feed_values
SELECT feed, file_path, line_no, landed_at,
       CASE WHEN landed_at < TIMESTAMPTZ '2024-03-04 00:00:00+00' THEN 1
            WHEN landed_at < TIMESTAMPTZ '2024-03-18 00:00:00+00' THEN 2 ELSE 3 END AS run_no,
       max(as_string) FILTER (name = 'customername') AS customername,
       max(as_string) FILTER (name = 'email') AS email,
       max(as_string) FILTER (name = 'phone') AS phone,
       max(as_string) FILTER (name = 'birthday') AS birthday,
       max(as_string) FILTER (name = 'serialnumber') AS serialnumber,
       max(as_bigint) FILTER (name = 'registrationdate') AS registrationdate,
       max(as_bigint) FILTER (name = 'lastupdatedate') AS lastupdatedate,
       max(as_bigint) FILTER (name = 'sharewithresearchasofdate') AS sharewithresearchasofdate,
       max(as_bigint) FILTER (name = 'sharewithpublicasofdate') AS sharewithpublicasofdate,
       max(as_bigint) FILTER (name = 'sharewithfriendsasofdate') AS sharewithfriendsasofdate,
       max(as_string) FILTER (name = 'user') AS "user",
       max(as_bigint) FILTER (name = 'timestamp') AS "timestamp",
       max(as_float) FILTER (name = 'x') AS x,
       max(as_float) FILTER (name = 'y') AS y,
       max(as_float) FILTER (name = 'z') AS z,
       max(as_bigint) FILTER (name = 'sensorreadingtime') AS sensorreadingtime,
       max(as_int) FILTER (name = 'distancefromobject') AS distancefromobject,
       max(as_int) FILTER (name = 'batterylevel') AS batterylevel
FROM feed_lines LEFT JOIN feed_values USING (feed, file_path, line_no)
WHERE is_object
GROUP BY feed, file_path, line_no, landed_at
