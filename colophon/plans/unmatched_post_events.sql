-- Events and revenue of ROI-window events whose article has no dictionary row.
WITH ev AS (
    SELECT property_name, wp_post_id, "timestamp", received_at,
           strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt_event,
           type, revenue, user_id, page_view_id, session_id
    FROM client_events
    WHERE property_name IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
      AND is_bot = false AND wp_post_id <> 0 AND url <> '' AND "timestamp" IS NOT NULL
      AND "timestamp" >= TIMESTAMPTZ '2026-12-22 00:00:00+00'
)
SELECT property_name, wp_post_id, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS paid_impressions, CAST(coalesce(sum(CAST(revenue AS DECIMAL(28, 12))) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS total_revenue
FROM ev
WHERE NOT EXISTS (SELECT 1 FROM post_metadata m WHERE m.property_name = ev.property_name AND m.wp_post_id = ev.wp_post_id)
GROUP BY property_name, wp_post_id
