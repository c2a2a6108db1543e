-- uses: trusted_customers
SELECT sensorreadingtime, serialnumber, distancefromobject, "user", x, y, z,
       ("timestamp"::HUGEINT - sensorreadingtime)::BIGINT AS gap_ms
FROM (SELECT row_number() OVER () AS id, * FROM step_trainer_landing)
JOIN (SELECT DISTINCT email AS "user", serialnumber FROM trusted_customers) USING (serialnumber)
JOIN accelerometer_landing USING ("user")
WHERE "timestamp"::HUGEINT BETWEEN sensorreadingtime::HUGEINT - 500 AND sensorreadingtime::HUGEINT + 500
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY abs(gap_ms), "timestamp", "user", x NULLS LAST, y NULLS LAST, z NULLS LAST
) = 1
