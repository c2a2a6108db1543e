-- uses: marked_instants
WITH strides AS (
    SELECT serialnumber, instant AS stride_start,
           lead(instant) OVER (PARTITION BY serialnumber ORDER BY instant) AS stride_end
    FROM marked_instants WHERE is_step QUALIFY stride_end::HUGEINT - stride_start <= 3000
), readings AS (
    SELECT DISTINCT serialnumber, "user", "timestamp", x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z
    FROM accelerometer_landing m JOIN trusted_customers ON m."user" = email
    WHERE isfinite(m.x) AND isfinite(m.y) AND isfinite(m.z)
), measured AS (
    SELECT s.serialnumber, stride_start, stride_end, min(distance) AS min_distance
    FROM strides s JOIN marked_instants i
      ON i.serialnumber = s.serialnumber AND instant >= stride_start AND instant < stride_end
    GROUP BY ALL
), described AS (
    SELECT s.serialnumber, "user", stride_start, stride_end - stride_start AS duration_ms, min_distance,
           count(*) AS readings, max(sqrt(x * x + y * y + z * z)) AS peak_magnitude,
           sqrt(var_pop(x) + var_pop(y) + var_pop(z)) AS sway
    FROM measured s JOIN readings r
      ON r.serialnumber = s.serialnumber AND "timestamp" >= stride_start AND "timestamp" < stride_end
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN sway < 0.0001 THEN 0 ELSE sway END AS sway) FROM described
