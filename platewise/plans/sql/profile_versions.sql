-- Versioned profile history with validity intervals per user.
SELECT update_id, user_id,
       row_number() OVER w AS version,
       updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current,
       weight_kg, height_cm, age, gender, activity_level
FROM profile_updates
WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, update_id)
