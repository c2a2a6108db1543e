-- uses: paired_readings
SELECT DISTINCT * FROM paired_readings
WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND distancefromobject BETWEEN 0 AND 8189
