-- Distinct human visitors, sessions and page impressions per site and UTC day.
SELECT property_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE type = 'page_impression') AS BIGINT) AS page_views,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE type = 'page_impression') AS DOUBLE) / count(DISTINCT user_id) END AS views_per_user
FROM client_events
WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
GROUP BY 1, 2
