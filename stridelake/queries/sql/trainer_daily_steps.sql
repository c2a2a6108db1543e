-- uses: marked_instants
SELECT serialnumber, instant // 86400000 - (instant % 86400000 < 0)::INTEGER AS day,
       count(*) AS instants, count(*) FILTER (is_step) AS steps, avg(distance) AS mean_distance
FROM marked_instants GROUP BY ALL
