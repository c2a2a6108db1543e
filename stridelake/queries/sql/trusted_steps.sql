-- uses: curated_customers
SELECT s.* FROM step_trainer_landing s JOIN curated_customers c USING (serialnumber)
