-- uses: feed_rows
SELECT "user", "timestamp", x, y, z, run_no FROM feed_rows WHERE feed = 'accelerometer'
