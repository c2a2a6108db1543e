WITH RECURSIVE links AS (
    SELECT DISTINCT a.email, b.email AS other
    FROM customer_landing a JOIN customer_landing b USING (serialnumber) WHERE a.email <> b.email
), reach (email, other) AS (
    SELECT email, email FROM customer_landing WHERE email IS NOT NULL
    UNION
    SELECT reach.email, links.other FROM reach JOIN links ON reach.other = links.email
)
SELECT reach.email, min(other) AS group_id, count(DISTINCT other) AS group_emails,
       count(DISTINCT serialnumber) AS group_serials
FROM reach JOIN customer_landing c ON c.email = reach.other
GROUP BY reach.email
