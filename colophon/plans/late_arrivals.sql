-- Late (over 1 hour) and clock-ahead events and the worst delay per stored site name and UTC day.
WITH e AS (SELECT property_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day, epoch_us(received_at) - epoch_us("timestamp") AS delay FROM client_events)
SELECT property_name, day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS future_events,
       CAST(max(delay) // 1000000 AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1, 2
