-- uses: parsed_motion, customer_trusted
SELECT m.* FROM parsed_motion m JOIN customer_trusted c ON m."user" = c.email
