-- Eligible photos no reply points at, and replies pointing at no eligible upload.
WITH photos AS (
  SELECT upload_id, user_id, path FROM photo_uploads
  WHERE lower(regexp_extract(path, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png')
    AND size_bytes BETWEEN 1 AND 20 * 1048576
), replies AS (
  SELECT DISTINCT ON (response_id) response_id, user_id, image_path FROM meal_responses
)
SELECT 'unanswered' AS kind, upload_id AS id, user_id, path FROM photos
WHERE path NOT IN (SELECT image_path FROM replies WHERE image_path IS NOT NULL)
UNION ALL
SELECT 'unknown_image' AS kind, response_id AS id, user_id, image_path AS path FROM replies
WHERE image_path IS NOT NULL AND image_path NOT IN (SELECT path FROM photos)
