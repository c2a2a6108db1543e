-- uses: trusted_steps
WITH fates (feed, fate) AS (
    SELECT 'customer',
           CASE WHEN sharewithresearchasofdate IS NULL THEN 'no_consent'
                WHEN email IN (SELECT email FROM curated_customers) THEN 'kept' ELSE 'no_motion' END
    FROM customer_landing
    UNION ALL
    SELECT 'accelerometer',
           CASE WHEN "user" IS NULL THEN 'null_key'
                WHEN "user" IN (SELECT email FROM trusted_customers) THEN 'kept'
                WHEN "user" IN (SELECT email FROM customer_landing) THEN 'no_consent' ELSE 'unknown' END
    FROM accelerometer_landing
    UNION ALL
    SELECT 'step_trainer',
           CASE WHEN serialnumber IS NULL THEN 'null_key'
                WHEN serialnumber IN (SELECT serialnumber FROM curated_customers) THEN 'kept'
                WHEN serialnumber IN (SELECT serialnumber FROM trusted_customers) THEN 'no_motion'
                WHEN serialnumber IN (SELECT serialnumber FROM customer_landing) THEN 'no_consent' ELSE 'unknown' END
    FROM step_trainer_landing
)
SELECT feed, fate, count(*) AS landing_rows,
       CASE WHEN fate <> 'kept' THEN 0
            WHEN feed = 'customer' THEN (SELECT count(*) FROM curated_customers)
            WHEN feed = 'accelerometer' THEN (SELECT count(*) FROM trusted_motion)
            ELSE (SELECT count(*) FROM trusted_steps) END AS zone_rows
FROM fates GROUP BY feed, fate
