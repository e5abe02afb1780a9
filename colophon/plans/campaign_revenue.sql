-- Whole visits credited to the tracking parameters of their landing page.
WITH ev AS (
    SELECT * FROM client_events
    WHERE is_bot = false AND session_id IS NOT NULL
      AND property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h')
),
landing AS (
    SELECT property_name, session_id, split_part(url, '#', 1) AS page
    FROM (
        SELECT property_name, session_id, url,
               row_number() OVER (PARTITION BY property_name, session_id ORDER BY "timestamp", event_id) AS place
        FROM ev WHERE url <> ''
    )
    WHERE place = 1
),
entries AS (
    SELECT property_name, session_id,
           CASE WHEN contains(page, '?') THEN string_split(substr(page, strpos(page, '?') + 1), '&') END AS parts
    FROM landing
),
visits AS (
    SELECT property_name, session_id,
           count(*) FILTER (WHERE type = 'page_impression') AS page_views,
           sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')) AS revenue
    FROM ev GROUP BY ALL
)
SELECT v.property_name,
       nullif(substr(list_filter(e.parts, lambda p: starts_with(p, 'utm_source='))[1], 12), '') AS source,
       nullif(substr(list_filter(e.parts, lambda p: starts_with(p, 'utm_medium='))[1], 12), '') AS medium,
       nullif(substr(list_filter(e.parts, lambda p: starts_with(p, 'utm_campaign='))[1], 14), '') AS campaign,
       count(*) AS sessions,
       CAST(sum(v.page_views) AS BIGINT) AS page_views,
       CAST(coalesce(sum(v.revenue), 0) AS DOUBLE) AS total_revenue
FROM visits v
LEFT JOIN entries e ON e.property_name = v.property_name AND e.session_id = v.session_id
GROUP BY ALL
