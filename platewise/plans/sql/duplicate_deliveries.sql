-- Replies delivered more than once, and whether all copies are identical.
SELECT response_id, any_value(user_id) AS user_id, count(*) AS copies,
       count(DISTINCT (user_id, seq, captured_at, received_at, language, image_path, raw_text)) = 1 AS identical
FROM meal_responses
GROUP BY response_id
HAVING count(*) > 1
