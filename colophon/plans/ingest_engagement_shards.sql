-- Hits of the shards 20261228 .. 20270103 with valid shard dates, plus the shard date.
SELECT *, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day
FROM engagement_events
WHERE event_date >= '20261228' AND event_date <= '20270103'
  AND regexp_full_match(event_date, '[0-9]{8}') AND CAST(try_strptime(event_date, '%Y%m%d') AS DATE) IS NOT NULL
