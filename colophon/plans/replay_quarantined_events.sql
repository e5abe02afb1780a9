-- ROI rows that take in events with a repaired site name: their figures without and with these events.
WITH named AS (
    SELECT DISTINCT ON (event_id) *, lower(regexp_replace(property_name, '^\s+|\s+$', '', 'g')) AS site,
           property_name NOT IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f', 'site_g', 'site_h') AS repaired
    FROM client_events
    WHERE type IN ('page_impression', 'ad_impression', 'ad_click', 'other')
      AND lower(regexp_replace(property_name, '^\s+|\s+$', '', 'g')) IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e', 'site_f')
    ORDER BY event_id, repaired
),
ev AS (
    SELECT n.site AS property_name, n.wp_post_id, strftime(timezone('UTC', n."timestamp"), '%Y-%m-%d') AS dt_event,
           n.type, CAST(n.revenue AS DECIMAL(28, 12)) AS revenue, n.page_view_id, n.repaired
    FROM named n JOIN post_metadata m ON m.property_name = n.site AND m.wp_post_id = n.wp_post_id
    WHERE n.is_bot = false AND n.wp_post_id <> 0 AND n.url <> '' AND n."timestamp" IS NOT NULL
      AND m.post_type NOT IN ('page', 'hub-page', 'contest', 'content_module', 'grid')
)
SELECT property_name, wp_post_id, dt_event,
       CASE WHEN bool_or(NOT repaired) THEN CAST(coalesce(sum(revenue) FILTER (WHERE NOT repaired AND type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) END AS old_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE type IN ('ad_impression', 'ad_click')), 0) AS DOUBLE) AS new_revenue,
       CASE WHEN bool_or(NOT repaired) THEN CAST(count(*) FILTER (WHERE NOT repaired AND type = 'ad_impression' AND revenue > 0) AS BIGINT) END AS old_paid_impressions,
       CAST(count(*) FILTER (WHERE type = 'ad_impression' AND revenue > 0) AS BIGINT) AS new_paid_impressions,
       CASE WHEN bool_or(NOT repaired) THEN CAST(count(DISTINCT page_view_id) FILTER (WHERE NOT repaired) AS BIGINT) END AS old_pageviews,
       CAST(count(DISTINCT page_view_id) AS BIGINT) AS new_pageviews
FROM ev
GROUP BY 1, 2, 3
HAVING bool_or(repaired)
