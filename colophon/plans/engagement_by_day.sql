-- Engagement measures per site and daily shard.
WITH h AS (
    SELECT property_name, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day, event_name, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM engagement_events
),
a AS (
    SELECT property_name, day,
           count(*) FILTER (WHERE event_name = 'page_view') AS pv,
           count(DISTINCT CASE WHEN event_name = 'session_start' THEN user_pseudo_id || '_' || CAST(sid AS VARCHAR) END) AS ts,
           sum(ms) FILTER (WHERE event_name = 'user_engagement') AS ms,
           count(DISTINCT sid) FILTER (WHERE event_name = 'user_engagement') AS ns,
           count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'user_engagement') AS nu
    FROM h GROUP BY property_name, day
)
SELECT property_name, day, CAST(pv AS BIGINT) AS pageviews, CAST(ts AS BIGINT) AS total_sessions,
       CASE WHEN ts = 0 THEN NULL ELSE CAST((200 * (pv) + (ts)) // (2 * (ts)) AS DOUBLE) / 100 END AS pageviews_per_session,
       CASE WHEN ms IS NULL THEN NULL ELSE CAST((200 * (ms) + (60000)) // (2 * (60000)) AS DOUBLE) / 100 END AS total_engaged_minutes,
       CASE WHEN ms IS NULL OR ns = 0 THEN NULL ELSE CAST((200 * (ms) + (1000 * ns)) // (2 * (1000 * ns)) AS DOUBLE) / 100 END AS avg_engagement_time_per_session_sec,
       CASE WHEN ms IS NULL OR nu = 0 THEN NULL ELSE CAST((200 * (ms) + (1000 * nu)) // (2 * (1000 * nu)) AS DOUBLE) / 100 END AS avg_engagement_time_per_user_sec
FROM a
