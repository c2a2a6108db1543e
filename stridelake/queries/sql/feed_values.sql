-- The last value of each lower-cased key of a line, read as each of the declared types.
-- uses: feed_members
SELECT feed, file_path, line_no, name, json_text,
       json_text::JSON ->> '$' AS as_string,
       CASE WHEN regexp_full_match(json_text, '-?\d+') THEN TRY_CAST(json_text AS BIGINT) END AS as_bigint,
       CASE WHEN regexp_full_match(json_text, '-?\d+') THEN TRY_CAST(json_text AS INTEGER) END AS as_int,
       CASE WHEN regexp_matches(json_text, '^-?\d') THEN TRY_CAST(json_text AS FLOAT) END AS as_float
FROM (SELECT *, lower(json_key) AS name FROM feed_members)
QUALIFY place = max(place) OVER (PARTITION BY feed, file_path, line_no, name)
