-- Sessions, page views and engaged minutes per site, week and device category.
WITH h AS (
    SELECT property_name, (CAST(try_strptime(event_date, '%Y%m%d') AS DATE) - CAST(isodow(CAST(try_strptime(event_date, '%Y%m%d') AS DATE)) - 1 AS INTEGER)) AS week_start, device.category AS device_category,
           event_name, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM engagement_events
)
SELECT property_name, week_start, device_category,
       CAST(count(DISTINCT user_pseudo_id || '_' || CAST(sid AS VARCHAR)) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS pageviews,
       CASE WHEN sum(ms) FILTER (WHERE event_name = 'user_engagement') IS NULL THEN NULL
            ELSE CAST((200 * (sum(ms) FILTER (WHERE event_name = 'user_engagement')) + (60000)) // (2 * (60000)) AS DOUBLE) / 100 END AS engaged_minutes
FROM h GROUP BY 1, 2, 3
