-- uses: curated_customers
FROM step_trainer_landing WHERE serialnumber IN (SELECT serialnumber FROM curated_customers)
