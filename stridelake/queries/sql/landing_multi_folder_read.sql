-- uses: feed_rows
SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder, "user",
       count(*) AS row_count, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM feed_rows WHERE feed = 'accelerometer'
GROUP BY ALL
