-- Event ids with more than one row: copies and distinct versions (NULL equal to NULL).
WITH v AS (SELECT "event_id", "timestamp", received_at, property_name, wp_post_id, type, revenue, user_id, page_view_id, session_id, session_start, is_bot, url, count(*) AS n FROM client_events GROUP BY ALL)
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY event_id HAVING sum(n) > 1
