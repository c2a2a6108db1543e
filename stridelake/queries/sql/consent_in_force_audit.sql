-- uses: trusted_customers
WITH readings AS (
    SELECT row_number() OVER () AS id, "user", "timestamp"
    FROM accelerometer_landing WHERE "user" IN (SELECT email FROM trusted_customers)
), in_force AS (
    FROM readings LEFT JOIN customer_landing ON email = "user" AND lastupdatedate <= "timestamp"
    QUALIFY lastupdatedate IS NOT DISTINCT FROM max(lastupdatedate) OVER (PARTITION BY id)
), verdicts AS (
    SELECT "user",
           CASE WHEN "timestamp" IS NULL THEN 'undated'
                WHEN count(lastupdatedate) = 0 THEN 'before_record'
                WHEN bool_and(coalesce(sharewithresearchasofdate <= "timestamp", false)) THEN 'with_consent'
                ELSE 'without_consent' END AS verdict
    FROM in_force GROUP BY id, "user", "timestamp"
)
SELECT "user", count(*) AS readings,
       count(*) FILTER (verdict = 'undated') AS undated,
       count(*) FILTER (verdict = 'before_record') AS before_record,
       count(*) FILTER (verdict = 'with_consent') AS with_consent,
       count(*) FILTER (verdict = 'without_consent') AS without_consent
FROM verdicts GROUP BY "user"
