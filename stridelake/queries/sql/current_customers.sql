FROM customer_landing WHERE email IS NOT NULL
QUALIFY lastupdatedate IS NOT DISTINCT FROM max(lastupdatedate) OVER (PARTITION BY email)
