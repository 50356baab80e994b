-- Daily counts of uploads that cannot go to analysis, by the first reason that applies.
WITH u AS (
  SELECT *,
         CASE WHEN lower(regexp_extract(path, '\.([^.]*)$', 1)) NOT IN ('jpg', 'jpeg', 'png') THEN 'bad_format'
              WHEN size_bytes < 1 THEN 'empty'
              WHEN size_bytes > 20 * 1048576 THEN 'too_large' END AS reason
  FROM photo_uploads
)
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS day, reason,
       count(*) AS uploads, count(DISTINCT user_id) AS users
FROM u WHERE reason IS NOT NULL
GROUP BY ALL
