SELECT *, step_rows > 0 AND curated_owners > 0 AND consenting_owners < owners AS exposed
FROM (
    SELECT c.serialnumber,
           count(DISTINCT email) AS owners,
           count(DISTINCT email) FILTER (consents) AS consenting_owners,
           count(DISTINCT email) FILTER (consents AND sends) AS curated_owners,
           (SELECT count(*) FROM step_trainer_landing s WHERE s.serialnumber = c.serialnumber) AS step_rows
    FROM (
        SELECT *, sharewithresearchasofdate IS NOT NULL AS consents,
               email IN (SELECT "user" FROM accelerometer_landing) AS sends
        FROM customer_landing WHERE serialnumber IS NOT NULL
    ) c
    GROUP BY c.serialnumber
)
WHERE owners >= 2
