-- Uploads that may go to analysis: jpg / jpeg / png, 1 byte to 20 MiB.
SELECT upload_id, user_id, path, lower(regexp_extract(path, '\.([^.]*)$', 1)) AS format, size_bytes
FROM photo_uploads
WHERE lower(regexp_extract(path, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png')
  AND size_bytes BETWEEN 1 AND 20 * 1048576
