-- BMR (Mifflin-St Jeor), daily need and -/+500 kcal targets from each user's current profile.
WITH p AS (
  SELECT *, coalesce(weight_kg >= 1 AND height_cm >= 1 AND age >= 1
                     AND activity_level IN ('Sedentary', 'Light', 'Moderate', 'Active', 'Very Active'), false) AS valid
  FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
), t AS (
  SELECT user_id,
         CASE WHEN valid THEN 10 * weight_kg + 6.25 * height_cm - 5 * age
                              + CASE WHEN gender = 'Male' THEN 5 ELSE -161 END END AS bmr,
         CASE activity_level WHEN 'Sedentary' THEN 1.2 WHEN 'Light' THEN 1.375 WHEN 'Moderate' THEN 1.55
                             WHEN 'Active' THEN 1.725 WHEN 'Very Active' THEN 1.9 END::DOUBLE AS factor
  FROM p
)
SELECT user_id, bmr, bmr * factor AS tdee, bmr * factor - 500 AS lose_target, bmr * factor + 500 AS gain_target,
       CAST(trunc(bmr) AS BIGINT) AS bmr_shown, CAST(trunc(bmr * factor) AS BIGINT) AS tdee_shown,
       CAST(trunc(bmr * factor - 500) AS BIGINT) AS lose_shown, CAST(trunc(bmr * factor + 500) AS BIGINT) AS gain_shown
FROM t
