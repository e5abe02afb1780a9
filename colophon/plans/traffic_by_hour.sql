-- Human events, page impressions and sessions per site, Toronto date and local hour.
SELECT property_name, CAST(timezone('America/Toronto', "timestamp") AS DATE) AS local_date,
       CAST(hour(timezone('America/Toronto', "timestamp")) AS INTEGER) AS local_hour,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE type = 'page_impression') AS BIGINT) AS page_views,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM client_events
WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
GROUP BY 1, 2, 3
