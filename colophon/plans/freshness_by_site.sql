-- Latest event, arrival and publication times per stored site name.
WITH e AS (
    SELECT property_name, max("timestamp") AS latest_event_at, max(received_at) AS latest_received_at,
           count(*) FILTER (WHERE "timestamp" > received_at) AS future_events
    FROM client_events GROUP BY 1
),
m AS (SELECT property_name, max(published_at) AS latest_published_at FROM post_metadata GROUP BY 1)
SELECT coalesce(e.property_name, m.property_name) AS property_name, e.latest_event_at, e.latest_received_at,
       m.latest_published_at, CAST(coalesce(e.future_events, 0) AS BIGINT) AS future_events
FROM e FULL OUTER JOIN m ON e.property_name = m.property_name
