-- uses: trusted_customers
WITH measured AS (
    SELECT "user", "timestamp"::HUGEINT - ("timestamp" % 5000 + 5000) % 5000 AS latest_start,
           sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS magnitude
    FROM accelerometer_landing
    WHERE "timestamp" IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
      AND "user" IN (SELECT email FROM trusted_customers)
)
SELECT "user", TRY_CAST(latest_start - earlier AS BIGINT) AS window_start, count(*) AS readings,
       avg(magnitude) AS mean_magnitude, min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude
FROM measured, unnest([0, 5000]) shifts (earlier)
GROUP BY ALL
