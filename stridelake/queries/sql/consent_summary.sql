-- uses: current_customers
WITH choices AS (
    SELECT CASE WHEN count(sharewithresearchasofdate) = count(*) THEN 'yes' ELSE 'no' END AS research,
           CASE WHEN count(sharewithpublicasofdate) = count(*) THEN 'yes' ELSE 'no' END AS public,
           CASE WHEN count(sharewithfriendsasofdate) = count(*) THEN 'yes' ELSE 'no' END AS friends
    FROM current_customers GROUP BY email
)
SELECT share_research, share_public, share_friends, count(*) AS customers
FROM choices, unnest([research, 'all']) r (share_research), unnest([public, 'all']) p (share_public),
     unnest([friends, 'all']) f (share_friends)
GROUP BY ALL
