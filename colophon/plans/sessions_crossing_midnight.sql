-- Human sessions per site and Toronto day of session start; those with events on a later
-- Toronto date, and the page impressions on those later dates.
WITH e AS (
    SELECT property_name, session_id, type, session_start,
           CAST(timezone('America/Toronto', "timestamp") AS DATE) AS event_day
    FROM client_events
    WHERE is_bot = false AND session_id IS NOT NULL
      AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
),
s AS (
    SELECT property_name, session_id, CAST(timezone('America/Toronto', min(session_start)) AS DATE) AS day
    FROM e GROUP BY 1, 2
),
per_session AS (
    SELECT s.property_name, s.session_id, s.day,
           max(e.event_day) > s.day AS crosses,
           count(*) FILTER (WHERE e.type = 'page_impression' AND e.event_day > s.day) AS moved
    FROM s JOIN e ON e.property_name = s.property_name AND e.session_id = s.session_id
    WHERE s.day IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT property_name, day, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE crosses) AS BIGINT) AS crossing_sessions,
       CAST(sum(moved) AS BIGINT) AS moved_page_views
FROM per_session GROUP BY 1, 2
