SELECT *,
       concat_ws(',',
           CASE WHEN coalesce("user", '') = '' THEN 'user_present' END,
           CASE WHEN "timestamp" IS NULL THEN 'time_present' END,
           CASE WHEN coalesce(isnan(x), true) OR coalesce(isnan(y), true) OR coalesce(isnan(z), true)
               THEN 'axes_present' END,
           CASE WHEN (abs(x) >= 8 AND NOT isnan(x)) OR (abs(y) >= 8 AND NOT isnan(y)) OR (abs(z) >= 8 AND NOT isnan(z))
                THEN 'not_saturated' END
       ) AS failed_rules,
       CASE WHEN failed_rules = '' THEN 'Passed' ELSE 'Failed' END AS outcome
FROM accelerometer_landing
