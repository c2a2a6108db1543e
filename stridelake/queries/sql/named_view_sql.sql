-- uses: trusted_customers
SELECT 'all' AS binding, serialnumber, count(*) AS pair_count
FROM step_trainer_landing JOIN customer_landing USING (serialnumber) GROUP BY serialnumber
UNION ALL
SELECT 'trusted', serialnumber, count(*)
FROM step_trainer_landing JOIN trusted_customers USING (serialnumber) GROUP BY serialnumber
