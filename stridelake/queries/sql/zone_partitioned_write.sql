-- uses: trusted_motion
SELECT *, "timestamp" // 86400000 - ("timestamp" % 86400000 < 0)::INTEGER AS day FROM trusted_motion
