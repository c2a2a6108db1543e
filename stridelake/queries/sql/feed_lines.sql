-- Every archived line, and whether it is exactly one JSON object.
-- DuckDB also accepts NaN, infinities and trailing commas, so those are looked for outside the strings.
SELECT *,
       regexp_full_match(json_line, '[\s\pZ]*') AS is_blank,
       json_valid(json_line) AND regexp_matches(json_line, '^\s*\{')
           AND NOT regexp_matches(regexp_replace(json_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
               AS is_object
FROM (
    SELECT 'customer' AS feed, * FROM customer_json
    UNION ALL SELECT 'accelerometer', * FROM accelerometer_json
    UNION ALL SELECT 'step_trainer', * FROM step_trainer_json
)
