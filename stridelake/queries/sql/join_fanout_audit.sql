-- uses: curated_customers
SELECT *, reading_rows * (customer_rows - 1) AS extra_rows
FROM (
    SELECT 'email' AS join_key, m."user" AS key_value, count(*) AS reading_rows,
           (SELECT count(*) FROM trusted_customers WHERE email = m."user") AS customer_rows
    FROM accelerometer_landing m GROUP BY m."user"
    UNION ALL
    SELECT 'serialnumber', s.serialnumber, count(*),
           (SELECT count(*) FROM curated_customers c WHERE c.serialnumber = s.serialnumber)
    FROM step_trainer_landing s GROUP BY s.serialnumber
)
WHERE customer_rows >= 2
