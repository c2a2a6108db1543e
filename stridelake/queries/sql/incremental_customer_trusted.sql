-- uses: customers_by_run
FROM customers_by_run WHERE sharewithresearchasofdate IS NOT NULL
