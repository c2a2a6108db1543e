-- uses: feed_rows
SELECT customername, email, phone, birthday, serialnumber, registrationdate, lastupdatedate,
       sharewithresearchasofdate, sharewithpublicasofdate, sharewithfriendsasofdate, run_no
FROM feed_rows WHERE feed = 'customer'
