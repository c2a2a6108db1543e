-- uses: parsed_steps, customer_curated
SELECT s.* FROM parsed_steps s JOIN customer_curated c USING (serialnumber)
