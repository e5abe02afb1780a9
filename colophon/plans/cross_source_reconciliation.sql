-- Daily page impressions from the events against page-view hits of the analytics export.
WITH c AS (
    SELECT property_name, CAST(timezone('America/Toronto', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS n
    FROM client_events WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND type = 'page_impression' GROUP BY 1, 2
),
a AS (
    SELECT property_name, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day, CAST(count(*) AS BIGINT) AS n
    FROM engagement_events WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND event_name = 'page_view' GROUP BY 1, 2
)
SELECT coalesce(c.property_name, a.property_name) AS property_name, coalesce(c.day, a.day) AS day,
       coalesce(c.n, 0) AS client_page_views, coalesce(a.n, 0) AS analytics_page_views,
       coalesce(c.n, 0) - coalesce(a.n, 0) AS difference,
       CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE CAST(coalesce(c.n, 0) AS DOUBLE) / a.n END AS ratio
FROM c FULL OUTER JOIN a ON c.property_name = a.property_name AND c.day = a.day
