-- Latest profile submission per user (by updated_at, then update_id) and whether it is valid.
SELECT user_id, update_id, updated_at, weight_kg, height_cm, age, gender, activity_level,
       coalesce(weight_kg >= 1 AND height_cm >= 1 AND age >= 1
                AND activity_level IN ('Sedentary', 'Light', 'Moderate', 'Active', 'Very Active'), false) AS valid
FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
