-- uses: feed_rows, landing_quarantine
WITH judged AS (
    SELECT l.feed, is_blank, is_object, reason, epoch_us(l.landed_at) AS landed_us,
           (CASE WHEN l.feed = 'accelerometer' THEN "timestamp" ELSE sensorreadingtime END)::HUGEINT * 1000
               AS reading_us
    FROM feed_lines l
    LEFT JOIN feed_rows USING (feed, file_path, line_no)
    LEFT JOIN landing_quarantine USING (feed, file_path, line_no)
    WHERE l.feed <> 'customer'
)
SELECT feed, make_timestamp(landed_us)::DATE AS landed_day, count(*) AS total_lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (reason = 'broken') AS broken_lines,
       count(*) FILTER (is_object) AS parsed_rows,
       count(*) FILTER (reason = 'misfit') AS misfit_rows,
       count(*) FILTER (landed_us - reading_us > 86400000000) AS late_rows,
       count(*) FILTER (reading_us > landed_us) AS future_rows
FROM judged GROUP BY ALL
