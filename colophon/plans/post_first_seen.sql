-- First human event of each dictionary article against its publication time.
SELECT m.property_name, m.wp_post_id, m.published_at,
       min(e."timestamp") AS first_event_at,
       (epoch_us(min(e."timestamp")) - epoch_us(m.published_at)) / 3600000000 AS hours_to_first_event,
       CAST(count(*) FILTER (WHERE e."timestamp" < m.published_at) AS BIGINT) AS events_before_publish
FROM post_metadata m
JOIN client_events e ON e.property_name = m.property_name AND e.wp_post_id = m.wp_post_id
WHERE e.is_bot = false
GROUP BY m.property_name, m.wp_post_id, m.published_at
