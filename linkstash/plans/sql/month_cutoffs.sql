-- Poll time minus six calendar months; a day missing in the target month rolls forward.
WITH d AS (
  SELECT poll_id, polled_at,
         DATE '1970-01-01' + CAST(floor(polled_at / 86400) AS INTEGER) AS day,
         polled_at - CAST(floor(polled_at / 86400) AS BIGINT) * 86400 AS tod
  FROM feed_polls
)
SELECT poll_id, polled_at,
       CAST((CAST(date_trunc('month', day) - INTERVAL 6 MONTH AS DATE)
             + CAST(day_of_month - 1 AS INTEGER) - DATE '1970-01-01') AS BIGINT) * 86400 + tod AS cutoff
FROM (SELECT *, dayofmonth(day) AS day_of_month FROM d)
