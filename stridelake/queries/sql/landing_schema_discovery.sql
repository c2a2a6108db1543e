-- uses: feed_members
SELECT feed, json_key,
       CASE WHEN json_text = 'null' THEN 'null'
            WHEN json_text IN ('true', 'false') THEN 'boolean'
            WHEN json_text LIKE '"%' THEN 'string'
            WHEN json_text LIKE '{%' THEN 'object'
            WHEN json_text LIKE '[%' THEN 'array'
            WHEN regexp_full_match(json_text, '-?\d+') THEN 'integer'
            ELSE 'decimal' END AS json_type,
       count(*) AS line_count,
       min(landed_at) AS first_landed_at,
       list_contains(
           CASE feed WHEN 'accelerometer' THEN ['user', 'timestamp', 'x', 'y', 'z']
                     WHEN 'step_trainer' THEN ['sensorreadingtime', 'serialnumber', 'distancefromobject']
                     ELSE ['customername', 'email', 'phone', 'birthday', 'serialnumber',
                           'registrationdate', 'lastupdatedate',
                           'sharewithresearchasofdate', 'sharewithpublicasofdate', 'sharewithfriendsasofdate'] END,
           lower(json_key)) AS declared
FROM (FROM feed_members QUALIFY place = max(place) OVER (PARTITION BY feed, file_path, line_no, json_key))
GROUP BY feed, json_key, json_type
