-- uses: parsed_customers
FROM parsed_customers WHERE sharewithresearchasofdate IS NOT NULL
