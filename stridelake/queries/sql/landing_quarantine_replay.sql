-- The paired table built twice: from the values as they landed, and with every quoted number taken as a number.
-- uses: feed_lines, feed_values, machine_learning_curated
WITH numbers AS (
    SELECT feed, file_path, line_no, name, as_string,
           CASE WHEN regexp_full_match(as_string, '-?(0|[1-9]\d*)') THEN TRY_CAST(as_string AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(as_string, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
                THEN TRY_CAST(as_string AS FLOAT) END AS fraction
    FROM feed_values
), repaired AS (
    SELECT feed,
           max(as_string) FILTER (name = 'email') AS email,
           max(as_string) FILTER (name = 'serialnumber') AS serialnumber,
           max(whole) FILTER (name = 'sharewithresearchasofdate') AS consent,
           list(name || '=' || as_string ORDER BY name)
               FILTER (name IN ('customername', 'phone', 'birthday') AND as_string IS NOT NULL) AS details,
           list(name || '=' || whole ORDER BY name) FILTER (
               name IN ('registrationdate', 'lastupdatedate', 'sharewithpublicasofdate', 'sharewithfriendsasofdate')
               AND whole IS NOT NULL
           ) AS dates,
           max(as_string) FILTER (name = 'user') AS "user",
           max(whole) FILTER (name = 'timestamp') AS "timestamp",
           max(fraction) FILTER (name = 'x') AS x,
           max(fraction) FILTER (name = 'y') AS y,
           max(fraction) FILTER (name = 'z') AS z,
           max(whole) FILTER (name = 'sensorreadingtime') AS sensorreadingtime,
           TRY_CAST(max(whole) FILTER (name = 'distancefromobject') AS INTEGER) AS distancefromobject
    FROM numbers GROUP BY feed, file_path, line_no
), trusted AS (
    SELECT email, serialnumber, consent, details, dates FROM repaired WHERE feed = 'customer' AND consent IS NOT NULL
), motion AS (
    SELECT m.* FROM repaired m JOIN trusted c ON m."user" = c.email WHERE feed = 'accelerometer'
), curated AS (
    SELECT DISTINCT * FROM trusted WHERE email IN (SELECT "user" FROM motion)
), steps AS (
    SELECT s.* FROM repaired s JOIN curated USING (serialnumber) WHERE feed = 'step_trainer'
)
SELECT * EXCLUDE (replayed), count(*) FILTER (NOT replayed) AS copies_before, count(*) FILTER (replayed) AS copies_after
FROM (
    SELECT *, false AS replayed FROM machine_learning_curated
    UNION ALL
    SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, m."user", m.x, m.y, m.z, true
    FROM steps s JOIN motion m ON s.sensorreadingtime = m."timestamp"
)
GROUP BY ALL
