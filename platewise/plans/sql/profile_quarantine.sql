-- Profile submissions that cannot yield targets, with the first reason and whether current.
WITH cur AS (
  SELECT update_id FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
), r AS (
  SELECT update_id, user_id, updated_at,
         CASE WHEN weight_kg IS NULL OR height_cm IS NULL OR age IS NULL OR activity_level IS NULL THEN 'missing_value'
              WHEN weight_kg < 1 OR height_cm < 1 OR age < 1 THEN 'out_of_range'
              WHEN activity_level NOT IN ('Sedentary', 'Light', 'Moderate', 'Active', 'Very Active') THEN 'unknown_activity'
         END AS reason
  FROM profile_updates
)
SELECT update_id, user_id, updated_at, reason, update_id IN (SELECT update_id FROM cur) AS is_current
FROM r WHERE reason IS NOT NULL
