SELECT m.*, consent_since
FROM accelerometer_landing m
JOIN (SELECT email, min(sharewithresearchasofdate) AS consent_since FROM customer_landing GROUP BY email)
  ON email = m."user" AND m."timestamp" >= consent_since
