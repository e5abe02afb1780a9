-- Human page impressions, sessions and their ratio per site and Toronto day of session start,
-- for events whose time and session start lie in [2026-12-07, 2027-01-04) Toronto midnights.
SELECT property_name, CAST(timezone('America/Toronto', session_start) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE type = 'page_impression') AS BIGINT) AS page_views,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CASE WHEN count(DISTINCT session_id) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE type = 'page_impression') AS DOUBLE) / count(DISTINCT session_id) END AS pps
FROM client_events
WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
  AND "timestamp" >= TIMESTAMPTZ '2026-12-07 00:00:00-05' AND "timestamp" < TIMESTAMPTZ '2027-01-04 00:00:00-05'
  AND session_start >= TIMESTAMPTZ '2026-12-07 00:00:00-05' AND session_start < TIMESTAMPTZ '2027-01-04 00:00:00-05'
GROUP BY 1, 2
ORDER BY 1, 2
