WITH states AS (
    SELECT email, lastupdatedate AS valid_from, bool_and(sharewithresearchasofdate IS NOT NULL) AS consenting
    FROM customer_landing WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL GROUP BY ALL
), changes AS (
    FROM states QUALIFY consenting IS DISTINCT FROM lag(consenting) OVER (PARTITION BY email ORDER BY valid_from)
)
SELECT email, valid_from, lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, consenting
FROM changes
