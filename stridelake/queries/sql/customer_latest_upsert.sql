-- uses: feed_rows
SELECT customername, email, phone, birthday, serialnumber, registrationdate, lastupdatedate,
       sharewithresearchasofdate, sharewithpublicasofdate, sharewithfriendsasofdate
FROM feed_rows WHERE feed = 'customer' AND email IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST, landed_at DESC, file_path DESC, line_no DESC
) = 1
