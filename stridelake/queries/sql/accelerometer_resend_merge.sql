-- uses: feed_rows
SELECT "user", "timestamp", x, y, z, landed_at, count(*) OVER (PARTITION BY "user", "timestamp") AS deliveries
FROM feed_rows WHERE feed = 'accelerometer' AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user", "timestamp" ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
