-- Share of bot-flagged rows per stored site name and UTC day.
SELECT property_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE is_bot = true) AS BIGINT) AS bot_events,
       CAST(count(*) FILTER (WHERE is_bot IS NULL) AS BIGINT) AS unflagged_events,
       CAST(count(*) FILTER (WHERE is_bot = true) AS DOUBLE) / count(*) AS bot_share
FROM client_events
GROUP BY 1, 2
