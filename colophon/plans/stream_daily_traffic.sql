-- Daily human traffic per site and Toronto day of session start over the whole table.
SELECT property_name, CAST(timezone('America/Toronto', session_start) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE type = 'page_impression') AS BIGINT) AS page_views,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CASE WHEN count(DISTINCT session_id) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE type = 'page_impression') AS DOUBLE) / count(DISTINCT session_id) END AS pps
FROM client_events
WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND session_start IS NOT NULL
GROUP BY 1, 2
