-- Per UTC capture day: distinct replies, those stored over an hour after capture, the largest
-- such delay in seconds and the late share.
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, captured_at, received_at FROM meal_responses
), d AS (
  SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 AS delay
  FROM r
)
SELECT day, count(*) AS replies, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) FILTER (WHERE delay > 3600) AS max_delay_s,
       CAST(count(*) FILTER (WHERE delay > 3600) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY day
