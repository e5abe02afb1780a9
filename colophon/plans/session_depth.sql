-- Human sessions per page-impression depth, per site and Toronto day of session start.
WITH s AS (
    SELECT property_name, session_id, min(session_start) AS first_start,
           CAST(count(*) FILTER (WHERE type = 'page_impression') AS BIGINT) AS depth
    FROM client_events
    WHERE is_bot = false AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AND session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT property_name, CAST(timezone('America/Toronto', first_start) AS DATE) AS day, depth, CAST(count(*) AS BIGINT) AS sessions
FROM s WHERE first_start IS NOT NULL
GROUP BY 1, 2, 3
